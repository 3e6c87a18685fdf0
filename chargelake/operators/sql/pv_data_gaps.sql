WITH readings AS (
    SELECT DISTINCT ON (system_id, ts) * FROM pv_readings
),
period AS (
    SELECT system_id, CAST(timezone('UTC', min(ts)) AS DATE) AS lo, CAST(timezone('UTC', max(ts)) AS DATE) AS hi
    FROM readings GROUP BY system_id
),
days AS (
    SELECT system_id, CAST(d AS DATE) AS day FROM period, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
counted AS (
    SELECT system_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n
    FROM readings WHERE ac_power_kw IS NOT NULL GROUP BY ALL
)
SELECT d.system_id, d.day, CAST(96 - coalesce(c.n, 0) AS INTEGER) AS missing_intervals
FROM days d LEFT JOIN counted c USING (system_id, day)
WHERE 96 - coalesce(c.n, 0) > 0
