WITH {{layers:silver_readings}},
kept AS (
    SELECT session_uid, reading_ts, energy_delivered_kwh AS e
    FROM silver_readings
    WHERE energy_delivered_kwh IS NOT NULL AND NOT isnan(energy_delivered_kwh) AND reading_ts IS NOT NULL
),
per_time AS (
    SELECT session_uid, reading_ts, max(e) AS e FROM kept GROUP BY ALL
),
prior AS (
    SELECT session_uid, reading_ts,
           max(e) OVER (PARTITION BY session_uid ORDER BY reading_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM per_time
)
SELECT k.session_uid, count(*) AS low_readings, max(p.prior_max - k.e) AS max_drop_kwh
FROM kept k JOIN prior p USING (session_uid, reading_ts)
WHERE p.prior_max > k.e
GROUP BY k.session_uid
