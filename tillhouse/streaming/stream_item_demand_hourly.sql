-- uses: rounded_views
SELECT date_trunc('hour', item_view_at) AS hour_start, item_name, count(*) AS item_views,
       ifnull(sum(added), 0)::BIGINT AS units_added, ifnull(sum(removed), 0)::BIGINT AS units_removed,
       ifnull(sum(added * price) FILTER (added > 0), 0) AS cart_value,
       count(*) FILTER (_fivetran_synced > item_view_at + INTERVAL 24 HOUR) AS late_views
FROM rounded_views
WHERE item_view_at IS NOT NULL
GROUP BY ALL
