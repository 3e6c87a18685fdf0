WITH {{layers:daily_site_energy}},
late AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS site,
           CAST(regexp_extract(file_path, '-(\d{4}-\d{2}-\d{2})T[^/]*$', 1) AS DATE) AS session_dt
    FROM meter_log
    WHERE ends_with(file_path, '.csv.gz') AND file_modified_at > TIMESTAMPTZ '2021-10-01 00:00:00+00'
)
SELECT d.*, (d.site, d.session_dt) IN (SELECT (site, session_dt) FROM late) AS refreshed
FROM daily_site_energy d
