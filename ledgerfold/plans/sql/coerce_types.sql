SELECT * REPLACE (trunc(past_miles)::INT AS past_miles, trunc(current_miles)::INT AS current_miles)
FROM fillups
WHERE (
    isfinite(total_cost)
    AND isfinite(gallons)
    AND trunc(past_miles) BETWEEN -2147483648 AND 2147483647
    AND trunc(current_miles) BETWEEN -2147483648 AND 2147483647
) IS NOT FALSE
