-- uses: client_session_metrics, client_latest_session, client_orders
SELECT client_id, client_name, ip, os, first_session_at, last_session_at, total_sessions, first_order_at, last_order_at,
       ifnull(total_orders, 0) AS total_orders
FROM client_session_metrics JOIN client_latest_session USING (client_id) LEFT JOIN client_orders USING (client_id)
UNION ALL BY NAME
SELECT DISTINCT client_id, 0 AS total_orders FROM web_sessions WHERE client_id IS NULL
