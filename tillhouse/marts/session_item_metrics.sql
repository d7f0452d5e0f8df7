-- uses: rounded_views
SELECT session_id, count(*) AS total_item_views, count(DISTINCT item_name) AS unique_items_viewed,
       ifnull(sum(added), 0) AS total_add_to_cart_quantity,
       ifnull(sum(removed), 0)::BIGINT AS total_remove_from_cart_quantity,
       count(*) FILTER (added > 0) AS add_to_cart_events, count(*) FILTER (removed > 0) AS remove_from_cart_events,
       min(item_view_at) AS first_item_view_at, max(item_view_at) AS last_item_view_at
FROM rounded_views
GROUP BY ALL
