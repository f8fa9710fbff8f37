-- uses: judged_changes
WITH logged AS (
    SELECT * REPLACE (
        IF(reason IS NULL, old_name, NULL) AS old_name,
        IF(reason IS NULL, old_salary, NULL) AS old_salary,
        IF(reason IS NULL, old_bonus, NULL) AS old_bonus
    )
    FROM judged_changes
)
SELECT
    change_id, t.employee_id, t.op,
    coalesce(a.reason, 'applied') AS booked_status, coalesce(t.reason, 'applied') AS status,
    a.old_name AS booked_old_name, t.old_name,
    a.old_salary AS booked_old_salary, t.old_salary,
    a.old_bonus AS booked_old_bonus, t.old_bonus
FROM (FROM logged WHERE queue = 'time') AS t
JOIN (FROM logged WHERE queue = 'arrival') AS a USING (change_id)
WHERE (a.reason, a.old_name, a.old_salary, a.old_bonus)
    IS DISTINCT FROM (t.reason, t.old_name, t.old_salary, t.old_bonus)
