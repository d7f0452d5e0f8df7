-- uses: fact_session, fact_session_as_of_2024_11_30, fact_session_as_of_2025_05_31
WITH settled AS (FROM fact_session INTERSECT FROM fact_session_as_of_2025_05_31)
SELECT *, 3 AS changed_in FROM (FROM fact_session EXCEPT FROM settled)
UNION ALL SELECT *, 2 FROM (FROM settled EXCEPT FROM fact_session_as_of_2024_11_30)
UNION ALL SELECT *, 1 FROM (FROM settled INTERSECT FROM fact_session_as_of_2024_11_30)
