SELECT employee_id,
       CASE WHEN quit_date SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND trim(quit_date, ' ') >= '0001'
            THEN try_cast(trim(quit_date, ' ') AS DATE) END AS quit_date
FROM gd_hr_quits
