-- uses: stg_orders, stg_sessions
SELECT DISTINCT ON (order_id) order_id, session_id, client_id, order_at_ts, client_name, payment_info, payment_method,
       phone, shipping_address, shipping_cost, state, tax_rate
FROM stg_orders LEFT JOIN stg_sessions USING (session_id)
ORDER BY client_id, session_id, order_at_ts, client_name, payment_info, payment_method, phone, shipping_address,
         shipping_cost, state, tax_rate
