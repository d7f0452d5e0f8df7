-- Session rows with their start read as a time.
SELECT session_id::VARCHAR AS session_id, client_id, ip, os, session_at, _fivetran_synced,
       CASE WHEN trim(session_at, ' ') SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
             AND trim(session_at, ' ') >= '0001'
            THEN try_cast(trim(session_at, ' ') AS TIMESTAMP) END AS session_at_ts
FROM web_sessions
