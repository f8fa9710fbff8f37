SELECT entry_id, total_cost / nullif(gallons, 0) AS paid_per_gallon, past_miles + current_miles / 2 AS halfway_miles
FROM fillups
