-- uses: audit_trail
SELECT
    lower(rtrim(edited_by, ' ')) AS login,
    date_trunc('month', edited_time)::DATE AS month_start,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (
        op = 'update'
        AND old_name IS NOT DISTINCT FROM new_name
        AND old_salary IS NOT DISTINCT FROM new_salary
        AND old_bonus IS NOT DISTINCT FROM new_bonus
    ) AS idle_updates,
    count(DISTINCT employee_id) AS employee_count,
    (coalesce(sum(new_salary), 0) - coalesce(sum(old_salary), 0))::BIGINT AS salary_change
FROM audit_trail
GROUP BY ALL
