-- uses: dim_sku, dim_sku_as_of_2024_11_30, dim_sku_as_of_2025_05_31
WITH settled AS (FROM dim_sku INTERSECT FROM dim_sku_as_of_2025_05_31)
SELECT *, 3 AS changed_in FROM (FROM dim_sku EXCEPT FROM settled)
UNION ALL SELECT *, 2 FROM (FROM settled EXCEPT FROM dim_sku_as_of_2024_11_30)
UNION ALL SELECT *, 1 FROM (FROM settled INTERSECT FROM dim_sku_as_of_2024_11_30)
