-- uses: cart_rows
SELECT session_id, count(DISTINCT item_name) AS unique_items_ordered, sum(added) AS total_units_ordered,
       sum(price)::DOUBLE / count(price) AS avg_price_per_unit, sum(worth) AS gross_item_revenue
FROM cart_rows
GROUP BY ALL
