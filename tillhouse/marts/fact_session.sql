-- uses: session_base, session_page_metrics, session_item_metrics
SELECT *, sign(total_page_views)::INTEGER AS has_page_view, sign(total_item_views)::INTEGER AS has_item_view,
       sign(add_to_cart_events)::INTEGER AS has_add_to_cart
FROM (
    SELECT session_base.*, ifnull(COLUMNS('^total_|^unique_|_events$'), 0), first_item_view_at, last_item_view_at
    FROM session_base
    LEFT JOIN session_page_metrics USING (session_id)
    LEFT JOIN session_item_metrics USING (session_id)
)
