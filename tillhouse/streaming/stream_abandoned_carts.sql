-- uses: cart_rows, stg_orders
SELECT session_id, last_added_at, units, cart_value
FROM (SELECT session_id, min(item_view_at) AS opened, max(item_view_at) AS last_added_at,
             last_added_at + INTERVAL 60 MINUTE AS deadline, sum(added)::BIGINT AS units, sum(worth) AS cart_value
      FROM cart_rows WHERE session_id IS NOT NULL AND item_view_at IS NOT NULL GROUP BY session_id) cart
WHERE deadline < DATE '2025-07-01'
  AND NOT EXISTS (FROM stg_orders WHERE session_id = cart.session_id AND order_at_ts BETWEEN opened AND deadline)
