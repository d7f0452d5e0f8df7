-- uses: basket_items
WITH held AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS baskets FROM basket_items)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS together, together / a.baskets AS confidence_a_to_b,
       together / b.baskets AS confidence_b_to_a,
       together * (SELECT count(DISTINCT session_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held a JOIN held b ON a.session_id = b.session_id AND a.item_name < b.item_name
GROUP BY item_a, item_b, a.baskets, b.baskets
HAVING together >= 3
