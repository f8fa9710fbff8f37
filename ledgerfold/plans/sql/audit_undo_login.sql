-- uses: audit_trail, employee_merge
WITH marked AS (
    SELECT *, bool_and(is_own) OVER (PARTITION BY employee_id ORDER BY edited_time DESC, change_id DESC) AS is_undone
    FROM (SELECT *, lower(rtrim(edited_by, ' ')) IS NOT DISTINCT FROM 'svc_review' AS is_own FROM audit_trail)
),
counted AS (
    SELECT employee_id, count(*) FILTER (is_undone) AS undone_changes, count(*) FILTER (NOT is_undone) AS kept_changes
    FROM marked
    WHERE is_own
    GROUP BY employee_id
),
first_undone AS (SELECT DISTINCT ON (employee_id) * FROM marked WHERE is_undone ORDER BY edited_time, change_id)
SELECT
    counted.*,
    CASE
        WHEN u.op = 'insert' THEN IF(m.employee_id IS NULL, NULL, 'delete')
        WHEN u.op IS NULL THEN NULL
        WHEN m.employee_id IS NULL THEN 'insert'
        WHEN (old_name, old_salary, old_bonus) IS DISTINCT FROM (m.employee_name, m.salary, m.bonus) THEN 'update'
    END AS op,
    coalesce(u.op != 'insert', m.employee_id IS NOT NULL) AS is_present,
    IF(u.op IS NULL, m.employee_name, old_name) AS employee_name,
    IF(u.op IS NULL, m.salary, old_salary) AS salary,
    IF(u.op IS NULL, m.bonus, old_bonus) AS bonus
FROM counted
LEFT JOIN first_undone AS u ON u.employee_id = counted.employee_id
LEFT JOIN employee_merge AS m ON m.employee_id = counted.employee_id
