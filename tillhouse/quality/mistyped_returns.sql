-- uses: fact_order
SELECT fact_order.order_id, min(line.order_id) AS typed_id, count(*) AS return_lines,
       count(*) FILTER (lower(is_refunded) = 'yes') > 0 AS says_refunded,
       if(says_refunded, net_item_revenue, 0) AS overstated_revenue
FROM gd_returns line
JOIN fact_order ON try_cast(split_part(trim(line.order_id, ' #'), '.', 1) AS HUGEINT)::VARCHAR = fact_order.order_id
WHERE line.order_id SIMILAR TO ' *#?\d+(\.0+)? *' AND line.order_id <> fact_order.order_id
GROUP BY fact_order.order_id, net_item_revenue
