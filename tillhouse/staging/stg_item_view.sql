-- uses: rounded_views
SELECT session_id, item_name, item_view_at AS item_view_at_ts, added AS add_to_cart_quantity,
       removed AS remove_from_cart_quantity, price AS price_per_unit
FROM rounded_views
