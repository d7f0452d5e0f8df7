-- uses: fact_order
SELECT state, payment_method, count(*) AS order_count, sum(is_refunded_flag)::BIGINT AS refunded_orders,
       count(DISTINCT client_id) AS client_count, sum(net_item_revenue) AS net_revenue,
       ifnull(sum(shipping_cost), 0) AS shipping_cost, sum(net_item_revenue::DOUBLE * ifnull(tax_rate, 0)) AS sales_tax
FROM (SELECT * REPLACE (ifnull(nullif(lower(trim(state, ' ')), ''), 'unknown') AS state,
                        ifnull(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method)
      FROM fact_order WHERE order_id IS NOT NULL)
GROUP BY CUBE (state, payment_method)
HAVING order_count > 0
