-- uses: basket_items
WITH RECURSIVE held(session_id, names, basket_count, total) AS (
    SELECT DISTINCT session_id, []::VARCHAR[], 0::BIGINT, count(DISTINCT session_id) OVER () FROM basket_items
    UNION ALL
    SELECT session_id, list_append(names, item_name) AS grown, count(*) OVER (PARTITION BY grown) AS holders, total
    FROM held JOIN basket_items USING (session_id)
    WHERE len(names) < 4 AND ifnull(item_name > names[-1], true)
    QUALIFY holders >= 3 AND holders * 5000 >= total
)
SELECT DISTINCT names[1] AS item_1, names[2] AS item_2, names[3] AS item_3, names[4] AS item_4, len(names) AS set_size,
       basket_count, basket_count / total AS support
FROM held
WHERE len(names) > 0
