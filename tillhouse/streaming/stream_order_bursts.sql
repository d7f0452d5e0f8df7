SELECT session_id::VARCHAR AS session_id, window_start, count(DISTINCT order_id) AS order_count,
       count(DISTINCT payment_info) AS payment_count, min(order_at) AS first_order_at, max(order_at) AS last_order_at
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, order_at) - to_minutes(unnest([0, 5])) AS window_start FROM web_orders)
WHERE order_id IS NOT NULL AND session_id IS NOT NULL AND order_at IS NOT NULL
GROUP BY ALL
HAVING order_count >= 3
