-- uses: rounded_views
SELECT *, coalesce(added * price, 0) AS worth FROM rounded_views WHERE added > 0
