-- uses: fact_order, fact_session, dim_client, dim_finance, finance_orders_daily, warehouse_build
WITH outcomes(model, column_name, against, checked, failures) AS (
    SELECT 'fact_order', 'session_id', 'fact_session', count(DISTINCT session_id),
           count(DISTINCT session_id) FILTER ((session_id IN (SELECT session_id FROM fact_session)) IS NOT TRUE)
    FROM fact_order
    WHERE client_id IS NOT NULL
    UNION ALL
    SELECT table_name, '*', 'latest refresh', 1, if(published, 0, 1) FROM warehouse_build
    UNION ALL
    SELECT 'fact_order', 'client_id', 'dim_client', count(DISTINCT client_id),
           count(DISTINCT client_id) FILTER ((client_id IN (SELECT client_id FROM dim_client)) IS NOT TRUE)
    FROM fact_order
    UNION ALL
    SELECT 'fact_session', 'client_id', 'dim_client', count(DISTINCT client_id),
           count(DISTINCT client_id) FILTER ((client_id IN (SELECT client_id FROM dim_client)) IS NOT TRUE)
    FROM fact_session
    UNION ALL
    SELECT 'dim_finance', unnest(['gross_revenue', 'net_revenue', 'shipping_cost']), 'fact_order', count(*),
           unnest([count(*) FILTER (books.gross_revenue <> ifnull(sold.gross_revenue, 0)),
                   count(*) FILTER (books.net_revenue <> ifnull(sold.net_revenue, 0)),
                   count(*) FILTER (books.shipping_cost <> ifnull(sold.shipping_cost, 0))])
    FROM dim_finance books
    LEFT JOIN finance_orders_daily sold USING (finance_date)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes
