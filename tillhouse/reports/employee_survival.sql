-- uses: employee_spells
WITH tenures AS (
    SELECT title, least(end_date, DATE '2025-06-30') - hire_date AS days,
           has_quit AND end_date <= DATE '2025-06-30' AS departed
    FROM employee_spells
    WHERE hire_date <= DATE '2025-06-30'
)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY title ORDER BY tenure_days) AS survival
FROM (SELECT title, tenure_days, count(*) AS at_risk, count(*) FILTER (departed AND days = tenure_days) AS departures
      FROM (SELECT DISTINCT title, days AS tenure_days FROM tenures WHERE departed) JOIN tenures USING (title)
      WHERE days >= tenure_days
      GROUP BY ALL)
