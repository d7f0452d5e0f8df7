-- uses: timed_sessions
SELECT DISTINCT ON (client_id) client_id, session_id, session_at_ts AS last_session_at, ip, os,
       min(session_at_ts) OVER (PARTITION BY client_id) AS first_session_at
FROM timed_sessions
WHERE client_id IS NOT NULL
ORDER BY session_at_ts DESC NULLS LAST, session_id DESC NULLS LAST, ip DESC NULLS LAST, os DESC NULLS LAST
