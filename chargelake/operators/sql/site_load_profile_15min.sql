WITH {{layers:silver_readings}},
per_session AS (
    SELECT site, session_uid,
           to_timestamp(floor(epoch(reading_ts) / 900) * 900) AS interval_start,
           avg(power_kw) AS kw
    FROM silver_readings
    WHERE power_kw IS NOT NULL AND NOT isnan(power_kw) AND reading_ts IS NOT NULL
    GROUP BY ALL
)
SELECT site, interval_start, sum(kw) AS site_kw, count(*) AS sessions, sum(kw) * 0.25::DOUBLE AS kwh
FROM per_session
GROUP BY ALL
