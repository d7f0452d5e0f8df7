-- uses: dim_employee
-- The employee table with both dates read strictly.
SELECT employee_id, city, annual_salary,
       CASE WHEN trim(COLUMNS('_date$'), ' ') SIMILAR TO '\d{4}-\d\d-\d\d' AND trim(COLUMNS('_date$'), ' ') >= '0001'
            THEN try_cast(trim(COLUMNS('_date$'), ' ') AS DATE) END
FROM dim_employee
