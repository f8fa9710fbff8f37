-- uses: logged_fillups
SELECT
    fillup_id, car_id, grade_id, total_cost,
    gallons * price_per_gallon AS list_cost, total_cost / list_cost AS cost_ratio
FROM logged_fillups
JOIN fuel_grades USING (grade_id)
WHERE gallons > 0 AND isfinite(price_per_gallon) AND price_per_gallon > 0 AND (cost_ratio > 1.25 OR cost_ratio < 0.75)
