-- uses: rounded_views
SELECT item_name, count(*) AS item_views, avg(y) AS cart_rate, covar_pop(y, x) / var_pop(x) AS slope,
       cart_rate - slope * avg(x) AS intercept, slope / nullif(cart_rate, 0) AS elasticity
FROM (SELECT item_name, price::DECIMAL(38, 2) AS price, ln(price) AS x, if(added > 0, 1, 0) AS y
      FROM rounded_views WHERE item_name IS NOT NULL AND price > 0)
GROUP BY item_name
HAVING item_views >= 30 AND max(price) >= 1.05 * min(price)
