SELECT client_id, ip, os, session_at, session_id::VARCHAR AS session_id FROM web_sessions
