WITH readings AS (
    SELECT DISTINCT ON (system_id, ts) * FROM pv_readings
),
hourly AS (
    SELECT system_id, date_trunc('hour', timezone('UTC', ts)) AS hour,
           sum(ac_power_kw * 0.25::DOUBLE) AS kwh, count(*) AS intervals
    FROM readings
    WHERE ac_power_kw IS NOT NULL AND NOT isnan(ac_power_kw)
    GROUP BY ALL
)
SELECT system_id, CAST(hour AS DATE) AS day, sum(kwh) AS kwh, CAST(sum(intervals) AS BIGINT) AS intervals,
       sum(intervals) / 96.0::DOUBLE AS coverage
FROM hourly
GROUP BY ALL
