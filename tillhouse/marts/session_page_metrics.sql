SELECT session_id::VARCHAR AS session_id, sum(views)::BIGINT AS total_page_views,
       count(page_name) AS unique_pages_viewed
FROM (SELECT session_id, page_name, count(*) AS views FROM web_page_views GROUP BY ALL)
GROUP BY ALL
