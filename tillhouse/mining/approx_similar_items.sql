WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS audience
    FROM (SELECT DISTINCT session_id, item_name FROM web_item_views WHERE session_id IS NOT NULL)
    QUALIFY audience >= 20
)
SELECT a.item_name AS item_a, b.item_name AS item_b, a.audience AS audience_a, b.audience AS audience_b,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.item_name < b.item_name
GROUP BY item_a, item_b, audience_a, audience_b
HAVING similarity >= 0.1
