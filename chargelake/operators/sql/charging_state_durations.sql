WITH {{layers:silver_readings}},
per_time AS (
    SELECT session_uid, reading_ts, max(coalesce(upper(trim(charging_state)), 'UNKNOWN')) AS state
    FROM silver_readings
    WHERE reading_ts IS NOT NULL
    GROUP BY ALL
),
held AS (
    SELECT session_uid, state,
           coalesce(epoch(lead(reading_ts) OVER (PARTITION BY session_uid ORDER BY reading_ts)) - epoch(reading_ts), 0) AS s
    FROM per_time
)
SELECT session_uid, state, CAST(sum(s) AS BIGINT) AS seconds, count(*) AS readings
FROM held
GROUP BY ALL
