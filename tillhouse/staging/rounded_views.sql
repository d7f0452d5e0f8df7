-- Item views with each number rounded from its printed form.
SELECT session_id::VARCHAR AS session_id, item_name, item_view_at, _fivetran_synced,
       CASE WHEN abs(add_to_cart_quantity) < 0.1 THEN 0
            ELSE try_cast(add_to_cart_quantity::VARCHAR AS DECIMAL(38, 0)) END AS added,
       remove_from_cart_quantity::DECIMAL(38, 0) AS removed,
       CASE WHEN abs(price_per_unit) < 0.001 THEN 0
            ELSE try_cast(price_per_unit::VARCHAR AS DECIMAL(18, 2)) END AS price
FROM web_item_views
