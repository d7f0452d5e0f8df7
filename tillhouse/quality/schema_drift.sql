-- uses: dim_client, dim_employee, dim_finance, dim_sku, fact_order, fact_session
SELECT model, name AS column_name, 'ok' AS status, value AS null_rows
FROM (
    SELECT 'dim_client' AS model, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_client) ON COLUMNS(*))
    UNION ALL SELECT 'dim_employee', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_employee)
                                             ON COLUMNS(*))
    UNION ALL SELECT 'dim_finance', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_finance)
                                            ON COLUMNS(*))
    UNION ALL SELECT 'dim_sku', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_sku) ON COLUMNS(*))
    UNION ALL SELECT 'fact_order', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_order) ON COLUMNS(*))
    UNION ALL SELECT 'fact_session', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_session)
                                             ON COLUMNS(*))
)
UNION ALL SELECT 'fact_order', 'is_refunded', 'missing', NULL
UNION ALL SELECT 'fact_session', unnest(['total_orders', 'first_order_at', 'last_order_at', 'total_shipping_cost',
                                         'has_order']),
                 'missing', NULL
