WITH {{layers:bronze}},
landings AS (
    SELECT split_part(file_path, '/', 1) AS site,
           fname,
           CAST(regexp_extract(fname, '(\d{4}-\d{2}-\d{2})T\d{2}-\d{2}-\d{2}-\d+\.csv\.gz$', 1) AS DATE) AS session_dt,
           CAST(timezone('UTC', file_modified_at) AS DATE) AS landed,
           max(TRY_CAST(energy_delivered_kwh AS DOUBLE)) AS energy
    FROM meter_files
    WHERE try_strptime(reading_ts_raw, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
    GROUP BY ALL
),
-- Every session anew for each day on which the site's day could have changed.
known AS (
    SELECT d.site, d.session_dt, d.landed, l.fname, round(max(l.energy) * 1000.0::DOUBLE) / 1000.0::DOUBLE AS kwh
    FROM (SELECT DISTINCT site, session_dt, landed FROM landings) d
    JOIN landings l ON l.site = d.site AND l.session_dt = d.session_dt AND l.landed <= d.landed
    GROUP BY ALL
),
states AS (
    SELECT site, session_dt, landed, count(*) AS sessions,
           round(CASE WHEN count_if(kwh IS NOT NULL AND TRY_CAST(kwh AS DECIMAL(28,6)) IS NULL) > 0
                      THEN sum(kwh)
                      ELSE CAST(sum(TRY_CAST(kwh AS DECIMAL(28,6))) AS DOUBLE) END * 100.0::DOUBLE) / 100.0::DOUBLE AS total
    FROM known
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(sessions) OVER w AS sessions_before, lag(total) OVER w AS total_before
    FROM states
    WINDOW w AS (PARTITION BY site, session_dt ORDER BY landed)
)
SELECT site, session_dt,
       landed AS known_from,
       lead(landed) OVER w AS known_to,
       sessions,
       total AS total_energy_kwh,
       total - lag(total) OVER w AS change_kwh
FROM compared
WHERE sessions IS DISTINCT FROM sessions_before OR total IS DISTINCT FROM total_before
WINDOW w AS (PARTITION BY site, session_dt ORDER BY landed)
