-- uses: date_bounds
SELECT unnest(generate_series(min_date, max_date, INTERVAL 1 DAY))::DATE AS finance_date FROM date_bounds
