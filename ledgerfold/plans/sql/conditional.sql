SELECT entry_id, CASE WHEN gallons > 0 AND NOT isnan(gallons) THEN 'fueled' ELSE 'empty' END AS kind FROM fillups
