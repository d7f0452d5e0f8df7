-- uses: cart_rows, stg_orders
WITH ranked AS (
    SELECT order_month, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, item_name) AS place,
           item_name, units, revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS revenue_share
    FROM (SELECT order_month, item_name, sum(added)::BIGINT AS units, sum(worth) AS revenue
          FROM cart_rows
          JOIN (SELECT session_id, date_trunc('month', min(order_at_ts))::DATE AS order_month
                FROM stg_orders GROUP BY ALL)
          USING (session_id)
          WHERE item_name IS NOT NULL AND order_month IS NOT NULL
          GROUP BY ALL)
)
SELECT this.*, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier ON earlier.item_name = this.item_name
  AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
WHERE this.place <= 10
