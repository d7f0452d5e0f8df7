-- uses: stg_orders, cart_rows
SELECT session_id, item_name, units, cart_value, count(*) AS order_versions, sum(units) AS units_sold
FROM (SELECT session_id, item_name, sum(added) AS units, sum(added * price) AS cart_value
      FROM cart_rows GROUP BY ALL)
JOIN stg_orders USING (session_id)
GROUP BY ALL
