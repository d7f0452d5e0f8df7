-- uses: timed_sessions
SELECT table_name, event_date, count(*) AS row_count, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag,
       count(*) FILTER (lag > 86400) AS over_one_day, count(*) FILTER (lag > 259200) AS over_three_days
FROM (
    SELECT table_name, event_at::DATE AS event_date,
           floor(date_diff('microsecond', event_at, synced) / 1e6)::BIGINT AS lag
    FROM (
        SELECT 'web_sessions', session_at_ts, _fivetran_synced FROM timed_sessions
        UNION ALL SELECT 'web_item_views', item_view_at, _fivetran_synced FROM web_item_views
        UNION ALL SELECT 'web_orders', order_at, _fivetran_synced FROM web_orders
    ) timed(table_name, event_at, synced)
    WHERE event_at IS NOT NULL
)
GROUP BY table_name, event_date
