-- uses: timed_sessions
SELECT client_id, session_at_ts AS valid_from,
       lead(session_at_ts) OVER (PARTITION BY client_id ORDER BY session_at_ts) AS valid_to,
       ip, os, valid_to IS NULL AS is_current
FROM (
    FROM (SELECT DISTINCT ON (client_id, session_at_ts) *
          FROM timed_sessions
          WHERE client_id IS NOT NULL AND session_at_ts IS NOT NULL
          ORDER BY session_id DESC NULLS FIRST, ip DESC NULLS FIRST, os DESC NULLS FIRST)
    QUALIFY lag([ip, os]) OVER (PARTITION BY client_id ORDER BY session_at_ts) IS DISTINCT FROM [ip, os]
)
