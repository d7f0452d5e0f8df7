-- uses: session_base, rounded_views, cart_rows, stg_orders
SELECT session_date, os, count(*) AS session_count, count(*) FILTER (viewed) AS viewing,
       count(*) FILTER (carted) AS carting,
       count(*) FILTER (carted AND ordered) AS ordering,
       count(*) FILTER (ordered AND NOT carted) AS ordering_without_cart,
       ordering / session_count AS conversion_rate
FROM (SELECT session_at_ts::DATE AS session_date, ifnull(nullif(lower(trim(os, ' ')), ''), 'unknown') AS os,
             EXISTS (FROM rounded_views WHERE session_id = visit.session_id) AS viewed,
             EXISTS (FROM cart_rows WHERE session_id = visit.session_id) AS carted,
             EXISTS (FROM stg_orders WHERE session_id = visit.session_id) AS ordered
      FROM session_base visit WHERE session_id IS NOT NULL)
GROUP BY session_date, os
