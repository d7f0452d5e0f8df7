-- uses: dim_sku
SELECT item_name, net_revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - net_revenue < 0.8 * total THEN 'A'
            WHEN so_far - net_revenue < 0.95 * total THEN 'B' ELSE 'C' END
       AS abc_class
FROM (SELECT *, row_number() OVER best AS place, sum(net_revenue) OVER best AS so_far, sum(net_revenue) OVER () AS total
      FROM dim_sku WHERE item_name IS NOT NULL AND net_revenue > 0
      WINDOW best AS (ORDER BY net_revenue DESC, item_name))
