-- uses: cart_rows, stg_orders
SELECT DISTINCT session_id, item_name FROM cart_rows SEMI JOIN stg_orders USING (session_id) WHERE item_name IS NOT NULL
