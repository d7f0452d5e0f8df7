-- uses: employee_spells
SELECT employee_id, title, annual_salary, count(*) OVER peers AS peers,
       quantile_cont(annual_salary::DOUBLE, 0.25) OVER peers AS band_low,
       quantile_cont(annual_salary::DOUBLE, 0.5) OVER peers AS band_median,
       quantile_cont(annual_salary::DOUBLE, 0.75) OVER peers AS band_high,
       rank() OVER (PARTITION BY title ORDER BY annual_salary DESC) AS salary_rank,
       annual_salary::DOUBLE / band_median AS median_ratio
FROM employee_spells
WHERE annual_salary > 0 AND DATE '2025-06-30' BETWEEN hire_date AND ifnull(end_date, DATE 'infinity')
WINDOW peers AS (PARTITION BY title)
