-- uses: audit_trail, employee_versions
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(edited_time)), max(edited_time), INTERVAL 1 MONTH)) AS month
    FROM audit_trail
)
SELECT
    month::DATE AS month_start,
    count(employee_id) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS total_salary,
    coalesce(sum(bonus), 0)::BIGINT AS total_bonus,
    (SELECT count(*) FROM audit_trail WHERE op = 'insert' AND date_trunc('month', edited_time) = month) AS hires,
    (SELECT count(*) FROM audit_trail WHERE op = 'delete' AND date_trunc('month', edited_time) = month) AS departures
FROM months
LEFT JOIN employee_versions
    ON (valid_from >= month + INTERVAL 1 MONTH OR valid_to < month + INTERVAL 1 MONTH) IS NOT TRUE
GROUP BY month
