-- uses: timed_sessions
WITH active AS (
    SELECT client_id FROM timed_sessions WHERE session_at_ts >= '2024-07-01'
    UNION
    SELECT client_id FROM web_sessions JOIN web_orders USING (session_id) WHERE order_at >= '2024-07-01'
), marked AS (
    SELECT 'web_sessions' AS table_name, *, client_id IN (FROM active) AS is_protected FROM web_sessions
    UNION ALL BY NAME
    SELECT 'web_orders' AS table_name, *,
           session_id IN (SELECT session_id FROM web_sessions JOIN active USING (client_id)) AS is_protected
    FROM web_orders
)
SELECT table_name, session_id, client_id, order_id,
       if(erased, NULL, ip) AS ip, if(erased, NULL, client_name) AS client_name, if(erased, NULL, phone) AS phone,
       if(erased, NULL, shipping_address) AS shipping_address, if(erased, NULL, payment_info) AS payment_info,
       _fivetran_synced, erased
FROM (SELECT *, _fivetran_synced < '2024-07-01' AND is_protected IS NOT TRUE AS erased FROM marked)
