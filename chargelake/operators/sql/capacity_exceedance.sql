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
)
SELECT p.site, p.interval_start, p.site_kw, c.service_capacity_kw, p.site_kw - c.service_capacity_kw AS excess_kw
FROM profile p JOIN charging_sites c ON p.site = c.site
WHERE p.site_kw > c.service_capacity_kw
