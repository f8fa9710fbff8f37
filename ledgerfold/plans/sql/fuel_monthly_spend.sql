-- uses: logged_fillups
SELECT
    date_trunc('month', day_ended)::DATE AS month_start,
    car_type,
    grade_id,
    count(*) AS fillup_count,
    sum(f.gallons) AS gallons,
    sum(f.total_cost) AS total_cost,
    sum(f.gallons) * any_value(price_per_gallon) AS list_cost,
    sum(current_miles) FILTER (f.gallons > 0)
        / sum(f.gallons) FILTER (f.gallons > 0 AND current_miles IS NOT NULL) AS mpg
FROM logged_fillups AS f
JOIN cars USING (car_id)
JOIN fuel_grades USING (grade_id)
GROUP BY ALL
