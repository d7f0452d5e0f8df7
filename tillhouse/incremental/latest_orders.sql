SELECT DISTINCT ON (order_id) * EXCLUDE (_fivetran_synced), min(_fivetran_synced) OVER copies AS first_synced_at,
       _fivetran_synced AS last_synced_at, count(*) OVER copies AS deliveries
FROM web_orders
WHERE order_id IS NOT NULL
WINDOW copies AS (PARTITION BY order_id)
ORDER BY last_synced_at DESC, session_id DESC, order_at DESC, client_name DESC, payment_method DESC, payment_info DESC,
         shipping_address DESC, shipping_cost DESC, state DESC, phone DESC, tax_rate DESC
