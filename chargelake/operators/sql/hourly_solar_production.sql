WITH readings AS (
    SELECT DISTINCT ON (system_id, ts) * FROM pv_readings
)
SELECT system_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
       sum(ac_power_kw * 0.25::DOUBLE) AS kwh, count(*) AS intervals
FROM readings
WHERE ac_power_kw IS NOT NULL AND NOT isnan(ac_power_kw)
GROUP BY ALL
