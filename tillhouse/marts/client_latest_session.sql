-- uses: timed_sessions
SELECT DISTINCT ON (client_id) client_id, ip, os
FROM timed_sessions
ORDER BY session_at_ts DESC NULLS FIRST, session_id DESC NULLS FIRST, ip DESC NULLS FIRST, os DESC NULLS FIRST
