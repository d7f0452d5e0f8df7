WITH shown AS (
    SELECT session_id, ifnull(nullif(lower(trim(page_name, ' ')), ''), 'unknown') AS page,
           count(DISTINCT page) OVER (PARTITION BY session_id) = 1 AS alone,
           EXISTS (FROM web_orders WHERE session_id = web_page_views.session_id) AS ordered
    FROM web_page_views
    WHERE session_id IS NOT NULL
)
SELECT page AS page_name, count(*) AS page_views, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (alone) AS only_page_sessions,
       count(DISTINCT session_id) FILTER (ordered) AS ordering_sessions,
       ordering_sessions / session_count AS conversion_rate,
       conversion_rate / (SELECT nullif(count(DISTINCT session_id) FILTER (ordered), 0) / count(DISTINCT session_id)
                          FROM shown) AS lift
FROM shown
GROUP BY page
