SELECT *, date_diff('microsecond', gap_start, ifnull(gap_end, TIMESTAMP '2025-07-02')) / 3.6e9 AS gap_hours,
       if(gap_hours > 72, 'error', 'warn') AS status
FROM (SELECT *, lead(gap_start) OVER (PARTITION BY table_name ORDER BY gap_start) AS gap_end
      FROM (SELECT 'web_sessions', _fivetran_synced FROM web_sessions
            UNION SELECT 'web_item_views', _fivetran_synced FROM web_item_views
            UNION SELECT 'web_page_views', _fivetran_synced FROM web_page_views
            UNION SELECT 'web_orders', _fivetran_synced FROM web_orders) stamps(table_name, gap_start))
WHERE gap_hours > 24
