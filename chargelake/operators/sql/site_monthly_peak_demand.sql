WITH {{layers:silver_readings}},
per_session AS (
    SELECT site, session_uid,
           to_timestamp(floor(epoch(reading_ts) / 900) * 900) AS interval_start,
           avg(power_kw) AS kw
    FROM silver_readings
    WHERE power_kw IS NOT NULL AND NOT isnan(power_kw) AND reading_ts IS NOT NULL
    GROUP BY ALL
),
profile AS (
    SELECT site, interval_start, sum(kw) AS site_kw FROM per_session GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', interval_start)) AS DATE) AS month,
           row_number() OVER (PARTITION BY site, CAST(date_trunc('month', timezone('UTC', interval_start)) AS DATE)
                              ORDER BY site_kw DESC, interval_start) AS rn
    FROM profile
)
SELECT site, month, max(site_kw) AS peak_kw, max(CASE WHEN rn = 1 THEN interval_start END) AS peak_at, avg(site_kw) AS mean_kw
FROM ranked
GROUP BY site, month
