WITH readings AS (
    SELECT DISTINCT ON (system_id, ts) * FROM pv_readings
),
kept AS (
    SELECT system_id, CAST(timezone('UTC', ts) AS DATE) AS day, ac_power_kw
    FROM readings WHERE ac_power_kw IS NOT NULL AND NOT isnan(ac_power_kw)
),
daily AS (
    SELECT system_id, day, sum(ac_power_kw * 0.25::DOUBLE) AS kwh, count(*) / 96.0::DOUBLE AS coverage,
           max(ac_power_kw) AS max_kw
    FROM kept GROUP BY ALL
),
dim AS (
    SELECT system_id,
           CASE WHEN regexp_matches(trim(rated_kw), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(rated_kw) AS DOUBLE) END AS rated_kw
    FROM (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY updated_at DESC) AS rn FROM pv_systems)
    WHERE rn = 1
),
train AS (
    SELECT d.system_id, d.kwh AS y,
           cos(2 * pi() * (dayofyear(d.day) - 1) / 365.0::DOUBLE) AS c,
           sin(2 * pi() * (dayofyear(d.day) - 1) / 365.0::DOUBLE) AS s
    FROM daily d LEFT JOIN dim USING (system_id)
    WHERE d.coverage >= 0.9 AND (dim.rated_kw IS NULL OR NOT (d.max_kw > 2 * dim.rated_kw))
),
sums AS (
    SELECT system_id, CAST(count(*) AS DOUBLE) AS n, count(*) AS n_days,
           sum(c) AS sc, sum(s) AS ss, sum(c * c) AS scc, sum(c * s) AS scs, sum(s * s) AS sss,
           sum(y) AS sy, sum(c * y) AS scy, sum(s * y) AS ssy
    FROM train GROUP BY system_id
),
solved AS (
    SELECT *,
           n * (scc * sss - scs * scs) - sc * (sc * sss - scs * ss) + ss * (sc * scs - scc * ss) AS det
    FROM sums WHERE n_days >= 30
),
fits AS (
    SELECT system_id, n_days,
           (sy * (scc * sss - scs * scs) - sc * (scy * sss - scs * ssy) + ss * (scy * scs - scc * ssy)) / det AS a0,
           (n * (scy * sss - scs * ssy) - sy * (sc * sss - scs * ss) + ss * (sc * ssy - scy * ss)) / det AS a1,
           (n * (scc * ssy - scy * scs) - sc * (sc * ssy - scy * ss) + sy * (sc * scs - scc * ss)) / det AS b1
    FROM solved WHERE abs(det) > 1e-9 * n * n * n
)
SELECT f.system_id, f.a0, f.a1, f.b1, f.n_days,
       1 - sum((t.y - (f.a0 + f.a1 * t.c + f.b1 * t.s)) ^ 2) / (sum(t.y * t.y) - sum(t.y) * sum(t.y) / count(*)) AS r2
FROM fits f JOIN train t USING (system_id)
GROUP BY f.system_id, f.a0, f.a1, f.b1, f.n_days
