WITH {{layers:silver_readings}},
per_time AS (
    SELECT session_uid, site, station_id, timezone('UTC', reading_ts) AS ts,
           max(CASE upper(trim(charging_state)) WHEN 'FAULT' THEN 2 WHEN 'CHARGING' THEN 1 ELSE 0 END) AS r
    FROM silver_readings
    WHERE charging_state IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY ALL
),
faults AS (
    SELECT f.*, CAST(f.ts AS DATE) AS day,
           coalesce((SELECT max_by(e.r, e.ts) FROM per_time e
                     WHERE e.session_uid = f.session_uid AND e.ts < f.ts AND e.r < 2) = 1, false) AS interrupts
    FROM per_time f
    WHERE f.r = 2
),
per_session AS (
    SELECT session_uid, site, station_id, day, count(*) AS n, max(ts) FILTER (interrupts) AS last_interrupt
    FROM faults GROUP BY ALL
)
SELECT site, station_id, day,
       CAST(sum(n) AS BIGINT) AS fault_readings,
       count(*) AS fault_sessions,
       count(last_interrupt) AS interrupted_sessions,
       count(*) FILTER (last_interrupt IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM per_time c WHERE c.session_uid = s.session_uid AND c.r = 1 AND c.ts > s.last_interrupt
       )) AS unresumed_sessions
FROM per_session s
GROUP BY site, station_id, day
