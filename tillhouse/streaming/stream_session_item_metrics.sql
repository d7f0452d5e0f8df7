-- uses: session_item_metrics
SELECT * FROM session_item_metrics WHERE session_id IS NOT NULL
