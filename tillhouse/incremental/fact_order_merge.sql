-- uses: fact_order, fact_order_as_of_2024_11_30, fact_order_as_of_2025_05_31
WITH settled AS (FROM fact_order INTERSECT FROM fact_order_as_of_2025_05_31), stamped AS (
    SELECT *, 3 AS changed_in FROM (FROM fact_order EXCEPT FROM settled)
    UNION ALL SELECT *, 2 FROM (FROM settled EXCEPT FROM fact_order_as_of_2024_11_30)
    UNION ALL SELECT *, 1 FROM (FROM settled INTERSECT FROM fact_order_as_of_2024_11_30)
)
SELECT * REPLACE (total_units_ordered::BIGINT AS total_units_ordered) FROM stamped
