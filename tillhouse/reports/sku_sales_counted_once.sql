-- uses: rounded_views, stg_orders
SELECT item_name, count(*) AS buying_sessions, sum(units)::BIGINT AS units_sold,
       sum(if(refunded, units, 0))::BIGINT AS returned_units, returned_units / units_sold AS return_rate,
       sum(if(refunded, 0, units * top_price)) AS net_revenue
FROM (SELECT session_id, item_name, sum(greatest(added, 0)) - sum(greatest(removed, 0)) AS units,
             ifnull(max(price) FILTER (added > 0), 0) AS top_price
      FROM rounded_views WHERE item_name IS NOT NULL GROUP BY ALL)
JOIN (SELECT session_id, count(*) FILTER (lower(trim(is_refunded, ' ')) IN ('yes', 'true')) > 0 AS refunded
      FROM stg_orders LEFT JOIN gd_returns USING (order_id) GROUP BY ALL) USING (session_id)
WHERE units > 0
GROUP BY item_name
