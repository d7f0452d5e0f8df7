-- uses: session_base, fact_order
SELECT visit.session_id, count(order_id) AS total_orders, min(order_at_ts) AS first_order_at,
       max(order_at_ts) AS last_order_at, ifnull(sum(shipping_cost), 0) AS total_shipping_cost,
       sign(count(order_id))::INTEGER AS has_order
FROM session_base visit
LEFT JOIN fact_order ON fact_order.session_id = visit.session_id AND order_id IS NOT NULL
GROUP BY ALL
