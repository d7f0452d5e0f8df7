-- uses: fact_order
SELECT *, is_refunded_flag = 1 AS is_refunded FROM fact_order
