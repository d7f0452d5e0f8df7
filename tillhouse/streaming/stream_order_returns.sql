-- uses: order_returns
SELECT order_id, order_at_ts, returned_date, ifnull(parcel.is_refunded_flag, 0) AS is_refunded_flag,
       CASE WHEN placed.order_id IS NULL THEN 'unmatched_return' WHEN parcel.order_id IS NULL THEN 'kept'
            WHEN parcel.is_refunded_flag = 1 THEN 'refunded' ELSE 'returned' END AS status
FROM (SELECT order_id::VARCHAR AS order_id, min(order_at) AS order_at_ts FROM web_orders GROUP BY ALL) placed
FULL JOIN order_returns parcel USING (order_id)
WHERE order_id IS NOT NULL
