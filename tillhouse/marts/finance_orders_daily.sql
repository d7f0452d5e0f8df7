-- uses: fact_order
SELECT order_at_ts::DATE AS finance_date, sum(gross_item_revenue) AS gross_revenue,
       sum(gross_item_revenue * is_refunded_flag) AS refunded_revenue, sum(net_item_revenue) AS net_revenue,
       ifnull(sum(shipping_cost), 0) AS shipping_cost
FROM fact_order
GROUP BY ALL
