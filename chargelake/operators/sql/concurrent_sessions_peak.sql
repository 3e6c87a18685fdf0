WITH {{layers:silver_readings}},
spans AS (
    SELECT session_uid, site, epoch_us(min(reading_ts)) AS s, epoch_us(max(reading_ts)) AS e
    FROM silver_readings WHERE reading_ts IS NOT NULL
    GROUP BY session_uid, site
),
days AS (
    SELECT DISTINCT site, d
    FROM spans, generate_series(CAST(floor(s / 86400000000) AS BIGINT), CAST(floor(e / 86400000000) AS BIGINT)) AS g(d)
),
candidates AS (
    SELECT site, d, d * 86400000000 AS t FROM days
    UNION
    SELECT days.site, days.d, spans.s FROM days JOIN spans
      ON days.site = spans.site AND CAST(floor(spans.s / 86400000000) AS BIGINT) = days.d
),
counts AS (
    SELECT c.site, c.d, c.t, count(sp.session_uid) AS n
    FROM candidates c LEFT JOIN spans sp ON c.site = sp.site AND sp.s <= c.t AND c.t <= sp.e
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site, d ORDER BY n DESC, t) AS rn FROM counts
)
SELECT site, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, n AS peak_sessions, make_timestamptz(t) AS peak_at
FROM ranked WHERE rn = 1
