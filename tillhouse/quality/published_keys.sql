-- uses: dim_client, dim_employee, dim_finance, dim_sku, fact_order, fact_session
SELECT model, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_client' AS model, client_id AS key_value FROM dim_client
    UNION ALL SELECT 'dim_employee', employee_id::VARCHAR FROM dim_employee
    UNION ALL SELECT 'dim_finance', finance_date::VARCHAR FROM dim_finance
    UNION ALL SELECT 'dim_sku', item_name FROM dim_sku
    UNION ALL SELECT 'fact_order', order_id FROM fact_order
    UNION ALL SELECT 'fact_session', session_id FROM fact_session
)
GROUP BY ALL
