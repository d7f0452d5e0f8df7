-- uses: finance_orders_daily
WITH days AS (
    SELECT order_date, ifnull(net_revenue, 0) AS net_revenue
    FROM (SELECT unnest(generate_series(min(finance_date), max(finance_date), INTERVAL 1 DAY))::DATE AS order_date
          FROM finance_orders_daily WHERE finance_date <= DATE '2025-06-30')
    LEFT JOIN finance_orders_daily ON finance_date = order_date
), smoothed AS (
    SELECT this.*, avg(other.net_revenue) FILTER (this.order_date - other.order_date < 7) AS avg_7_days,
           avg(other.net_revenue) FILTER (this.order_date - other.order_date < 28) AS avg_28_days,
           CASE WHEN count(*) > 56 THEN median(other.net_revenue::DECIMAL(38, 3))
                FILTER (dayofweek(this.order_date) = dayofweek(other.order_date) AND other.order_date < this.order_date)
           END AS usual
    FROM days this JOIN days other ON this.order_date - other.order_date BETWEEN 0 AND 56
    GROUP BY ALL
)
SELECT * EXCLUDE (usual), usual::DOUBLE AS usual_revenue,
       CASE WHEN usual > 0 AND net_revenue > 2 * usual THEN 'spike'
            WHEN usual > 0 AND 2 * net_revenue < usual THEN 'slump' ELSE 'normal' END AS flag
FROM smoothed
