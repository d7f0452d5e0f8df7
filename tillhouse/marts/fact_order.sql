-- uses: order_joined
SELECT DISTINCT ON (order_id) *
FROM order_joined
ORDER BY client_id, session_id, order_at_ts, client_name, payment_info, payment_method, phone, shipping_address,
         shipping_cost, state, tax_rate
