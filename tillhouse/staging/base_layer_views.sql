-- uses: stg_sessions, stg_item_view, stg_page_views, stg_orders, stg_returns, stg_expenses, stg_hr_joins, stg_hr_quits
SELECT *, source_rows - view_rows AS dropped_rows
FROM (VALUES
    ('base_sessions', 'web_sessions', (SELECT count(*) FROM web_sessions), (SELECT count(*) FROM stg_sessions)),
    ('base_item_view', 'web_item_views', (SELECT count(*) FROM web_item_views), (SELECT count(*) FROM stg_item_view)),
    ('base_page_views', 'web_page_views', (SELECT count(*) FROM web_page_views), (SELECT count(*) FROM stg_page_views)),
    ('base_orders', 'web_orders', (SELECT count(*) FROM web_orders), (SELECT count(*) FROM stg_orders)),
    ('base_returns', 'gd_returns', (SELECT count(*) FROM gd_returns), (SELECT count(*) FROM stg_returns)),
    ('base_expenses', 'gd_expenses', (SELECT count(*) FROM gd_expenses), (SELECT count(*) FROM stg_expenses)),
    ('base_hr_joins', 'gd_hr_joins', (SELECT count(*) FROM gd_hr_joins), (SELECT count(*) FROM stg_hr_joins)),
    ('base_hr_quits', 'gd_hr_quits', (SELECT count(*) FROM gd_hr_quits), (SELECT count(*) FROM stg_hr_quits))
) counts(view_name, source_table, source_rows, view_rows)
