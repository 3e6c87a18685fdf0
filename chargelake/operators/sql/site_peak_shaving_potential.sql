WITH {{layers:silver_readings}},
drawn AS (
    SELECT site, session_uid, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', reading_ts)) AS t, avg(power_kw) AS kw
    FROM silver_readings
    WHERE power_kw IS NOT NULL AND NOT isnan(power_kw) AND reading_ts IS NOT NULL
    GROUP BY ALL
),
means AS (
    SELECT session_uid, avg(kw) AS even_kw FROM drawn GROUP BY session_uid
),
loads AS (
    SELECT site, t, sum(kw) AS kw, sum(even_kw) AS even_kw FROM drawn JOIN means USING (session_uid) GROUP BY ALL
)
SELECT site, CAST(date_trunc('month', t) AS DATE) AS month,
       max(kw) AS peak_kw, max(even_kw) AS even_peak_kw, max(kw) - max(even_kw) AS drop_kw
FROM loads
GROUP BY ALL
