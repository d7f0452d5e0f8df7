-- uses: published_keys
SELECT model AS table_name, key_column, ifnull(sum(row_count), 0)::BIGINT AS row_count,
       count(key_value) AS distinct_keys,
       ifnull(sum(row_count) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys,
       count(key_value) FILTER (row_count > 1) AS repeated_keys
FROM (VALUES ('dim_client', 'client_id'), ('dim_employee', 'employee_id'), ('dim_finance', 'finance_date'),
             ('dim_sku', 'item_name'), ('fact_order', 'order_id'),
             ('fact_session', 'session_id')) marts(model, key_column)
LEFT JOIN published_keys USING (model)
GROUP BY ALL
