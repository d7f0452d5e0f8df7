SELECT date_trunc('month', day)::DATE AS order_month, count(*) AS order_count,
       count(*) FILTER (came_back) AS returned_orders, returned_orders / order_count AS return_rate,
       count(*) FILTER (lag <= 7) AS within_7_days, count(*) FILTER (lag <= 30) AS within_30_days,
       median(lag) AS median_lag_days
FROM (SELECT day, EXISTS (FROM gd_returns WHERE order_id = id) AS came_back,
             (SELECT min(returned_at) FROM gd_returns WHERE order_id = id AND returned_at >= day) - day AS lag
      FROM (SELECT order_id::VARCHAR AS id, min(order_at)::DATE AS day FROM web_orders GROUP BY ALL)
      WHERE id IS NOT NULL AND day IS NOT NULL)
GROUP BY order_month
