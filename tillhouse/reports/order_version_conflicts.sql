-- uses: stg_orders
SELECT order_id, versions, string_agg(name, ',' ORDER BY name) FILTER (value > 1) AS differing_columns,
       shipping_spread, moves_day
FROM (SELECT order_id, count(*) AS versions,
             max(shipping_cost)::DECIMAL(38, 2) - min(shipping_cost) AS shipping_spread,
             count(DISTINCT order_at_ts::DATE) > 1 AS moves_day
      FROM stg_orders GROUP BY ALL HAVING versions > 1)
JOIN (UNPIVOT (SELECT order_id, count(DISTINCT [COLUMNS(* EXCLUDE (order_id))]) FROM stg_orders GROUP BY order_id)
      ON COLUMNS(* EXCLUDE (order_id))) USING (order_id)
GROUP BY ALL
