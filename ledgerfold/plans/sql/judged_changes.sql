-- Each employee's changes applied one at a time, in two orders: by time, and by arrival.
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY queue, employee_id ORDER BY IF(queue = 'time', edited_time, NULL), change_id
        ) AS turn,
        CASE
            WHEN employee_id IS NULL THEN 'missing_key'
            WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'unknown_op'
            WHEN length(rtrim(edited_by, ' ')) > 20 THEN 'too_long'
            WHEN op != 'delete' AND length(rtrim(employee_name, ' ')) > 20 THEN 'too_long'
        END AS fault
    FROM (SELECT DISTINCT unnest(['time', 'arrival']) AS queue, * FROM employee_changes)
),
walk (queue, employee_id, turn, refusal, old_row, new_row) AS (
    SELECT
        queue, employee_id, 0::BIGINT, NULL::VARCHAR, NULL::STRUCT(name VARCHAR, salary INT, bonus INT),
        IF(e.employee_id IS NULL, NULL, {'name': e.employee_name, 'salary': e.salary, 'bonus': e.bonus})
    FROM (SELECT DISTINCT queue, employee_id FROM queued)
    LEFT JOIN employees AS e USING (employee_id)
    UNION ALL
    SELECT
        c.queue, c.employee_id, c.turn,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN op = 'insert' AND w.new_row IS NOT NULL THEN 'duplicate_key'
            WHEN op != 'insert' AND w.new_row IS NULL THEN 'absent_key'
        END AS verdict,
        w.new_row,
        CASE
            WHEN verdict IS NOT NULL THEN w.new_row
            WHEN op != 'delete' THEN {'name': c.employee_name, 'salary': c.salary, 'bonus': c.bonus}
        END
    FROM walk AS w
    JOIN queued AS c ON c.queue = w.queue AND c.employee_id = w.employee_id AND c.turn = w.turn + 1
)
SELECT
    queue, coalesce(refusal, fault) AS reason, change_id, op, employee_id,
    old_row.name AS old_name, new_row.name AS new_name,
    old_row.salary AS old_salary, new_row.salary AS new_salary,
    old_row.bonus AS old_bonus, new_row.bonus AS new_bonus,
    edited_by, edited_time
FROM queued
LEFT JOIN walk USING (queue, employee_id, turn)
