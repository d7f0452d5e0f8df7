-- uses: stg_orders, cart_rows
-- Every combination of an order version, a cart row of its session and one of its return lines.
SELECT order_id, session_id, item_name, added, price, lower(is_refunded) IS NOT DISTINCT FROM 'true' AS refunded,
       if(refunded, 0, added * price) AS kept
FROM stg_orders JOIN cart_rows USING (session_id) LEFT JOIN gd_returns USING (order_id)
