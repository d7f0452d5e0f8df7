-- uses: sold_lines
SELECT item_name, sum(added)::BIGINT AS gross_units_sold, sum(if(refunded, added, 0))::BIGINT AS returned_units,
       gross_units_sold - returned_units AS net_units_sold,
       sum(price)::DOUBLE / count(price) AS avg_price_per_unit, sum(kept) AS net_revenue
FROM sold_lines
GROUP BY item_name
