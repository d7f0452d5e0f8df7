-- uses: known_orders
SELECT client_id, DATE '2025-06-30' - max(order_at_ts)::DATE AS recency_days, count(*) AS order_count,
       sum(net_item_revenue) AS net_revenue
FROM known_orders
WHERE order_at_ts < DATE '2025-07-01'
GROUP BY ALL
