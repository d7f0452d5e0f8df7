SELECT table_name, max_loaded_at, date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-07-02') / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 24 * error_days THEN 'error'
            WHEN age_hours > 24 * warn_days THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'web_sessions', 1, 3, max(_fivetran_synced) FROM web_sessions
    UNION ALL SELECT 'web_item_views', 1, 3, max(_fivetran_synced) FROM web_item_views
    UNION ALL SELECT 'web_page_views', 1, 3, max(_fivetran_synced) FROM web_page_views
    UNION ALL SELECT 'web_orders', 1, 3, max(_fivetran_synced) FROM web_orders
    UNION ALL SELECT 'gd_expenses', 7, 14, max(_fivetran_synced) FROM gd_expenses
    UNION ALL SELECT 'gd_returns', 7, 14, max(_fivetran_synced) FROM gd_returns
    UNION ALL SELECT 'gd_hr_joins', 30, 60, max(_fivetran_synced) FROM gd_hr_joins
    UNION ALL SELECT 'gd_hr_quits', 30, 60, max(_fivetran_synced) FROM gd_hr_quits
) loads(table_name, warn_days, error_days, max_loaded_at)
