-- uses: stg_hr_joins, stg_hr_quits
WITH hires AS (
    SELECT employee_id, hire_date, max(annual_salary) AS annual_salary,
           ifnull(min(nullif(lower(trim(COLUMNS(['city', 'title']), ' ')), '')), 'unknown'),
           row_number() OVER career AS spell_number, lead(hire_date) OVER career AS next_hire
    FROM stg_hr_joins
    WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
    GROUP BY employee_id, hire_date
    WINDOW career AS (PARTITION BY employee_id ORDER BY hire_date)
)
SELECT employee_id, hire_date, ifnull(quit, next_hire - 1) AS end_date, quit IS NOT NULL AS has_quit, spell_number,
       annual_salary, city, title
FROM (SELECT *, (SELECT min(quit_date) FROM stg_hr_quits
                 WHERE employee_id = hires.employee_id AND quit_date >= hire_date
                   AND (quit_date < next_hire OR next_hire IS NULL)) AS quit
      FROM hires)
