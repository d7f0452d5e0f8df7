-- uses: rounded_views
SELECT session_id, visit_number, min(item_view_at) AS started_at, max(item_view_at) AS ended_at, count(*) AS item_views,
       count(DISTINCT item_name) AS distinct_items, ifnull(sum(added * price) FILTER (added > 0), 0) AS cart_value
FROM (SELECT *, 1 + count(*) FILTER (paused) OVER (PARTITION BY session_id ORDER BY item_view_at) AS visit_number
      FROM (SELECT *, item_view_at > lag(item_view_at) OVER (PARTITION BY session_id ORDER BY item_view_at)
                                     + INTERVAL 30 MINUTE AS paused
            FROM rounded_views WHERE session_id IS NOT NULL AND item_view_at IS NOT NULL))
GROUP BY ALL
