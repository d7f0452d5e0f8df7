-- uses: timed_sessions
SELECT client_id, min(earliest) AS first_session_at, max(latest) AS last_session_at, count(session_id) AS total_sessions
FROM (SELECT client_id, session_id, min(session_at_ts) AS earliest, max(session_at_ts) AS latest
      FROM timed_sessions GROUP BY ALL)
GROUP BY ALL
