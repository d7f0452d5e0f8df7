SELECT order_id, count(line.order_id) AS return_lines,
       count(*) FILTER (lower(line.is_refunded) = 'yes') > 0 AS is_refunded,
       count(*) FILTER (lower(line.is_refunded) = 'true') > 0 AS refunded_for_sku,
       count(DISTINCT lower(line.is_refunded)) FILTER (lower(line.is_refunded) IN ('yes',
                                                                                   'true')) = 1 AS rules_disagree,
       count(*) FILTER (lower(trim(line.is_refunded, ' ')) IN ('yes', 'true')) > 0 AS refunded_either
FROM (SELECT DISTINCT order_id::VARCHAR AS order_id FROM web_orders WHERE order_id IS NOT NULL)
LEFT JOIN gd_returns line USING (order_id)
GROUP BY order_id
