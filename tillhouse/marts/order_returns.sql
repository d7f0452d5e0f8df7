SELECT order_id, min(returned_at) AS returned_date,
       (count(*) FILTER (lower(is_refunded) = 'yes') > 0)::INTEGER AS is_refunded_flag
FROM gd_returns
GROUP BY ALL
