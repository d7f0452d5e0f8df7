-- uses: timed_sessions
SELECT session_id, min(COLUMNS(* EXCLUDE (session_id)))
FROM (SELECT session_id, client_id, session_at_ts, ip, os FROM timed_sessions)
GROUP BY session_id
