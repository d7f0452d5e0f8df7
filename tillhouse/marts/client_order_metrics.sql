-- uses: client_orders
SELECT * FROM client_orders
