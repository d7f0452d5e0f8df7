WITH links(child_table, key, is_known) AS (
    SELECT 'web_item_views', session_id::VARCHAR, session_id IN (SELECT session_id FROM web_sessions)
    FROM web_item_views
    UNION ALL
    SELECT 'web_page_views', session_id::VARCHAR, session_id IN (SELECT session_id FROM web_sessions)
    FROM web_page_views
    UNION ALL
    SELECT 'web_orders', session_id::VARCHAR, session_id IN (SELECT session_id FROM web_sessions) FROM web_orders
    UNION ALL
    SELECT 'gd_returns', order_id, order_id IN (SELECT order_id::VARCHAR FROM web_orders) FROM gd_returns
    UNION ALL
    SELECT 'gd_hr_quits', employee_id::VARCHAR, employee_id IN (SELECT employee_id FROM gd_hr_joins) FROM gd_hr_quits
)
SELECT audited.child_table, parent_table, count(links.child_table) AS child_rows,
       count(links.child_table) - count(key) AS null_key_rows, count(key) FILTER (is_known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (is_known IS NOT TRUE) AS orphan_keys
FROM (VALUES ('web_item_views', 'web_sessions'), ('web_page_views', 'web_sessions'), ('web_orders', 'web_sessions'),
             ('gd_returns', 'web_orders'), ('gd_hr_quits', 'gd_hr_joins')) audited(child_table, parent_table)
LEFT JOIN links ON links.child_table = audited.child_table
GROUP BY ALL
