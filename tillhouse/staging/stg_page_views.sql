SELECT session_id::VARCHAR AS session_id, page_name FROM web_page_views
