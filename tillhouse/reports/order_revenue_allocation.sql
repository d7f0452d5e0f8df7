-- uses: fact_order, cart_rows
SELECT order_id, ifnull(sum(added), 0)::BIGINT AS allocated_units, ifnull(sum(worth), 0) AS allocated_revenue,
       gross_item_revenue AS session_revenue, session_revenue - allocated_revenue AS excess_revenue
FROM fact_order
LEFT JOIN (SELECT added, worth,
                  (SELECT first(order_id ORDER BY order_at_ts, order_id) FROM fact_order
                   WHERE session_id = cart_rows.session_id AND order_at_ts >= item_view_at
                     AND order_id IS NOT NULL) AS order_id
           FROM cart_rows) USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, gross_item_revenue
