WITH {{layers:silver_sessions}}
SELECT session_uid, count(*) AS occurrences
FROM silver_sessions
WHERE session_uid IS NOT NULL
GROUP BY session_uid
HAVING count(*) > 1
