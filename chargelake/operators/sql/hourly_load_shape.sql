WITH {{layers:silver_readings}},
per_time AS (
    SELECT session_uid, site, reading_ts, max(energy_delivered_kwh) AS e
    FROM silver_readings
    WHERE energy_delivered_kwh IS NOT NULL AND NOT isnan(energy_delivered_kwh) AND reading_ts IS NOT NULL
    GROUP BY ALL
),
rises AS (
    SELECT session_uid, site, reading_ts,
           e - coalesce(max(e) OVER (PARTITION BY session_uid ORDER BY reading_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rise
    FROM per_time
),
hourly AS (
    SELECT session_uid, site, date_trunc('hour', timezone('UTC', reading_ts)) AS hour, sum(rise) AS kwh
    FROM rises WHERE rise > 0 GROUP BY ALL
)
SELECT site, CAST(hour(hour) AS INTEGER) AS hour_of_day, sum(kwh) AS kwh,
       count(DISTINCT session_uid) AS sessions, count(DISTINCT CAST(hour AS DATE)) AS days,
       sum(kwh) / count(DISTINCT CAST(hour AS DATE)) AS avg_kwh_per_day
FROM hourly
GROUP BY ALL
