-- uses: finance_source_dates
SELECT min(finance_date) AS min_date,
       CASE WHEN count(*) > 0 THEN least(max(finance_date), DATE '2025-06-30', min_date + 9999) END AS max_date
FROM finance_source_dates
