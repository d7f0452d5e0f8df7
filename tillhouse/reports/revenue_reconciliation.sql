-- uses: fact_order, sold_lines, stg_orders
SELECT order_id, order_revenue, sku_revenue, sku_revenue - order_revenue AS difference, order_versions,
       count(line.order_id) AS return_lines, count(*) FILTER (lower(is_refunded) = 'yes') AS yes_lines,
       count(*) FILTER (lower(is_refunded) = 'true') AS true_lines
FROM (SELECT order_id, net_item_revenue AS order_revenue,
             (SELECT ifnull(sum(kept), 0) FROM sold_lines WHERE order_id = fact_order.order_id) AS sku_revenue,
             (SELECT count(*) FROM stg_orders WHERE order_id = fact_order.order_id) AS order_versions
      FROM fact_order WHERE order_id IS NOT NULL)
LEFT JOIN gd_returns line USING (order_id)
WHERE order_revenue <> sku_revenue
GROUP BY ALL
