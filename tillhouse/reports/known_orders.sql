-- uses: fact_order
SELECT * FROM fact_order WHERE order_id IS NOT NULL AND client_id IS NOT NULL AND order_at_ts IS NOT NULL
