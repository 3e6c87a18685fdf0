WITH readings AS (
    SELECT DISTINCT ON (system_id, ts) * FROM pv_readings
),
monthly AS (
    SELECT system_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, sum(ac_power_kw * 0.25::DOUBLE) AS kwh
    FROM readings
    WHERE ac_power_kw IS NOT NULL AND NOT isnan(ac_power_kw)
    GROUP BY ALL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY updated_at DESC) AS rn FROM pv_systems
    ) WHERE rn = 1
),
dim AS (
    SELECT system_id,
           CASE WHEN regexp_matches(trim(rated_kw), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(rated_kw) AS DOUBLE) END AS rated_kw,
           CASE WHEN regexp_matches(trim(expected_kwh_per_day), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(expected_kwh_per_day) AS DOUBLE) END AS expected_kwh_per_day
    FROM latest
)
SELECT m.system_id, m.month, m.kwh,
       CAST(day(last_day(m.month)) AS INTEGER) AS days,
       m.kwh / (nullif(d.rated_kw, 0) * day(last_day(m.month)) * 24.0::DOUBLE) AS capacity_factor,
       d.expected_kwh_per_day * day(last_day(m.month)) AS expected_kwh,
       m.kwh / nullif(d.expected_kwh_per_day * day(last_day(m.month)), 0) AS performance_ratio
FROM monthly m LEFT JOIN dim d USING (system_id)
