-- uses: fact_order, fact_session, dim_client, dim_sku, dim_employee, dim_finance
SELECT view_name, column_count, row_count, ifnull(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'int_order', 19, count(*), sum(net_item_revenue)::DECIMAL(38, 2) FROM fact_order
    UNION ALL SELECT 'int_session', 18, count(*), sum(total_item_views)::DECIMAL(38, 2) FROM fact_session
    UNION ALL SELECT 'int_client', 10, count(*), sum(total_orders)::DECIMAL(38, 2) FROM dim_client
    UNION ALL SELECT 'int_sku', 6, count(*), sum(net_revenue)::DECIMAL(38, 2) FROM dim_sku
    UNION ALL SELECT 'int_employee', 6, count(*), sum(annual_salary)::DECIMAL(38, 2) FROM dim_employee
    UNION ALL SELECT 'int_finance', 15, count(*), sum(booked_profit)::DECIMAL(38, 2) FROM dim_finance
) AS views(view_name, column_count, row_count, total)
