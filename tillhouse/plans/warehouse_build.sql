-- uses: key_profile, rounded_views, stg_expenses
WITH broken AS (
    SELECT (SELECT count(add_to_cart_quantity) + count(price_per_unit) FROM web_item_views)
               > (SELECT count(added) + count(price) FROM rounded_views) AS views,
           EXISTS (FROM web_orders WHERE tax_rate NOT SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
                   OR (tax_rate IS NOT NULL AND isfinite(try_cast(tax_rate AS DOUBLE)) IS NOT TRUE)) AS taxes,
           (SELECT count(*) FROM gd_expenses WHERE trim(expense_type, ' ') <> '' AND trim(expense_amount, ' ') <> '')
               > (SELECT count(*) FROM stg_expenses) AS bills
)
SELECT key_profile.* EXCLUDE (repeated_keys),
       NOT CASE table_name WHEN 'dim_employee' THEN false WHEN 'fact_session' THEN views WHEN 'dim_client' THEN taxes
                           WHEN 'dim_finance' THEN views OR taxes OR bills ELSE views OR taxes END AS published
FROM key_profile, broken
