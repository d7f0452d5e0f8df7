-- Every order row credited to every client of its session.
SELECT client_id, max(client_name) AS client_name, min(order_at) AS first_order_at, max(order_at) AS last_order_at,
       count(DISTINCT order_id) AS total_orders
FROM web_sessions JOIN web_orders USING (session_id)
WHERE client_id IS NOT NULL
GROUP BY ALL
