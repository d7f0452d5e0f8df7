SELECT DISTINCT order_id::VARCHAR AS order_id, session_id::VARCHAR AS session_id, client_name, order_at AS order_at_ts,
       payment_method, payment_info, shipping_address,
       CASE WHEN shipping_cost SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
            THEN try_cast(trim(shipping_cost, ' ') AS DECIMAL(18, 2)) END AS shipping_cost,
       state, phone,
       CASE WHEN tax_rate SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *' AND isfinite(try_cast(tax_rate AS DOUBLE))
            THEN try_cast(tax_rate AS DOUBLE) END AS tax_rate
FROM web_orders
