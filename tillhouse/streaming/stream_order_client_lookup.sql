-- uses: session_base
SELECT order_id::VARCHAR AS order_id, web_orders.session_id::VARCHAR AS session_id, order_at AS order_at_ts,
       session_base.session_id IS NOT NULL AS session_known, client_id, os, session_at_ts
FROM web_orders LEFT JOIN session_base ON session_base.session_id = web_orders.session_id::VARCHAR
