-- uses: sold_lines
SELECT session_id, item_name, sum(added)::BIGINT AS gross_units_sold,
       sum(if(refunded, added, 0))::BIGINT AS returned_units, ifnull(sum(kept), 0) AS net_revenue
FROM sold_lines
GROUP BY ALL
