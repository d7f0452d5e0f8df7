SELECT session_id::VARCHAR AS session_id, count(*) AS item_views, count(DISTINCT item_name) AS distinct_items,
       max(next_minute) AS peak_minute_views, (max(micros) - min(micros)) // 1000000 AS span_seconds,
       peak_minute_views >= 30 AS too_fast, span_seconds > 86400 AS too_long
FROM (SELECT *, epoch_us(item_view_at) AS micros,
             count(*) OVER (PARTITION BY session_id ORDER BY micros RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
             AS next_minute
      FROM web_item_views WHERE session_id IS NOT NULL AND item_view_at IS NOT NULL)
GROUP BY session_id
HAVING too_fast OR too_long
