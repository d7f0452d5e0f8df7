-- uses: known_orders
WITH placed AS (
    SELECT client_id, net_item_revenue,
           date_trunc('month', min(order_at_ts) OVER (PARTITION BY client_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_at_ts) AS age
    FROM known_orders
    WHERE order_at_ts < DATE '2025-07-01'
)
SELECT cohort_month, months_since, count(DISTINCT client_id) AS cohort_size,
       count(DISTINCT client_id) FILTER (age = months_since) AS active_clients,
       active_clients / cohort_size AS retention,
       ifnull(sum(net_item_revenue) FILTER (age = months_since), 0) AS net_revenue,
       (sum(net_item_revenue) FILTER (age <= months_since))::DOUBLE / cohort_size AS value_per_client
FROM (SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01'))) AS months_since
      FROM placed)
GROUP BY cohort_month, months_since
