-- uses: stg_orders
SELECT * FROM stg_orders
