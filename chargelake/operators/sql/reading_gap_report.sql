WITH {{layers:silver_readings}},
times AS (
    SELECT DISTINCT session_uid, reading_ts FROM silver_readings WHERE reading_ts IS NOT NULL
),
gaps AS (
    SELECT session_uid,
           epoch(reading_ts) - epoch(lag(reading_ts) OVER (PARTITION BY session_uid ORDER BY reading_ts)) AS gap
    FROM times
)
SELECT session_uid, CAST(max(gap) AS BIGINT) AS max_gap_s, CAST(count_if(gap > 300) AS BIGINT) AS gaps, count(*) AS readings
FROM gaps
GROUP BY session_uid
HAVING max(gap) > 300
