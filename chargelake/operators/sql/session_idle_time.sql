WITH {{layers:silver_readings}},
per_time AS (
    SELECT session_uid, site, station_id, reading_ts, max(charging_current_a) AS cur
    FROM silver_readings WHERE reading_ts IS NOT NULL
    GROUP BY ALL
),
held AS (
    SELECT *, coalesce(epoch(lead(reading_ts) OVER (PARTITION BY session_uid ORDER BY reading_ts)) - epoch(reading_ts), 0) AS s
    FROM per_time
),
per_session AS (
    SELECT session_uid, site, station_id,
           CAST(epoch(max(reading_ts)) - epoch(min(reading_ts)) AS BIGINT) AS plugged_s,
           CAST(sum(CASE WHEN cur > 0 THEN s ELSE 0 END) AS BIGINT) AS charging_s
    FROM held GROUP BY ALL
)
SELECT session_uid, site, station_id, plugged_s, charging_s, plugged_s - charging_s AS idle_s,
       CASE WHEN plugged_s > 0 THEN (plugged_s - charging_s) / plugged_s END AS idle_share
FROM per_session
