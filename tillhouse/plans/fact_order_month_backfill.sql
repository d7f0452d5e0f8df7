-- uses: fact_order, fact_order_as_of_2024_12_01
SELECT date_trunc('month', order_at_ts)::DATE AS order_month, count(*) AS order_count,
       sum(gross_item_revenue) AS gross_revenue, sum(net_item_revenue) AS net_revenue, backfilled
FROM (SELECT *, true AS backfilled FROM fact_order UNION ALL SELECT *, false FROM fact_order_as_of_2024_12_01)
WHERE backfilled = (order_month IS NOT DISTINCT FROM DATE '2024-11-01')
GROUP BY ALL
