WITH measured AS (
    SELECT system_id, time_bucket(INTERVAL 15 minutes, timezone('UTC', ts), TIMESTAMP '2000-01-01') AS interval_start, avg(ac_power_kw) AS kw
    FROM (SELECT DISTINCT system_id, ts, ac_power_kw FROM pv_readings WHERE NOT isnan(ac_power_kw))
    GROUP BY ALL
),
grid AS (
    SELECT system_id, unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 15 minutes)) AS interval_start
    FROM measured GROUP BY system_id
),
missing AS (SELECT * FROM grid ANTI JOIN measured USING (system_id, interval_start)),
slots AS (SELECT system_id, interval_start::TIME AS slot, interval_start::DATE AS day, kw FROM measured),
sides AS (
    SELECT m.system_id, m.interval_start, m.interval_start::DATE AS day,
           arg_max(s.kw, s.day) FILTER (s.day < m.interval_start::DATE) AS before_kw, max(s.day) FILTER (s.day < m.interval_start::DATE) AS before_day,
           arg_min(s.kw, s.day) FILTER (s.day > m.interval_start::DATE) AS after_kw, min(s.day) FILTER (s.day > m.interval_start::DATE) AS after_day
    FROM missing m LEFT JOIN slots s ON s.system_id = m.system_id AND s.slot = m.interval_start::TIME
    GROUP BY ALL
)
SELECT system_id, timezone('UTC', interval_start) AS interval_start, kw AS ac_power_kw, false AS is_filled FROM measured
UNION ALL
SELECT system_id, timezone('UTC', interval_start),
       coalesce(before_kw + (after_kw - before_kw) * (day - before_day) / (after_day - before_day), before_kw, after_kw), true
FROM sides
