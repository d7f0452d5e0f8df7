-- uses: stg_orders, stg_sessions, order_item_metrics, order_returns
SELECT order_id, session_id,
       (SELECT min(client_id) FROM stg_sessions WHERE session_id = stg_orders.session_id) AS client_id,
       order_at_ts, client_name, payment_info, payment_method, phone, shipping_address, shipping_cost, state, tax_rate,
       ifnull(unique_items_ordered, 0) AS unique_items_ordered, ifnull(total_units_ordered, 0) AS total_units_ordered,
       avg_price_per_unit, ifnull(gross_item_revenue, 0) AS gross_item_revenue,
       returned_date, ifnull(is_refunded_flag, 0) AS is_refunded_flag,
       if(is_refunded_flag = 1, 0, ifnull(gross_item_revenue, 0)) AS net_item_revenue
FROM stg_orders
LEFT JOIN order_item_metrics USING (session_id)
LEFT JOIN order_returns USING (order_id)
