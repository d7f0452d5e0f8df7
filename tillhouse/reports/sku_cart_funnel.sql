-- uses: rounded_views, stg_orders
SELECT item_name, count(DISTINCT session_id) AS viewing_sessions,
       count(DISTINCT session_id) FILTER (added > 0) AS carting_sessions,
       count(DISTINCT session_id) FILTER (added > 0 AND ordered) AS ordering_sessions,
       ifnull(sum(added * price) FILTER (added > 0 AND NOT ordered), 0) AS abandoned_value,
       carting_sessions / viewing_sessions AS cart_rate,
       1 - ordering_sessions / nullif(carting_sessions, 0) AS abandon_rate
FROM (SELECT *, EXISTS (FROM stg_orders WHERE session_id = rounded_views.session_id) AS ordered FROM rounded_views)
WHERE session_id IS NOT NULL AND item_name IS NOT NULL
GROUP BY item_name
