-- uses: rounded_views
WITH days AS (
    SELECT item_name, day, first(price ORDER BY views DESC, price DESC) AS price, sum(views) AS views
    FROM (SELECT item_name, item_view_at::DATE AS day, price, count(*) AS views FROM rounded_views GROUP BY ALL)
    WHERE item_name IS NOT NULL AND day IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT item_name, min(day) AS first_day, max(day) AS last_day, price, sum(views)::BIGINT AS item_views,
       lag(price) OVER (PARTITION BY item_name ORDER BY first_day) AS previous_price
FROM (SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY day)
                - row_number() OVER (PARTITION BY item_name, price ORDER BY day) AS island FROM days)
GROUP BY item_name, price, island
