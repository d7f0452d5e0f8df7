SELECT employee_id, CASE WHEN stretch >= '0001' THEN try_cast(stretch AS DATE) END AS hire_date,
       city, annual_salary, title
FROM (SELECT *, regexp_extract(hire_date, '\d{4}-\d{2}-\d{2}') AS stretch FROM gd_hr_joins)
