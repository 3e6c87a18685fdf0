WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY updated_at DESC) AS rn FROM pv_systems
    ) WHERE rn = 1
)
SELECT system_id, site,
       CASE WHEN regexp_matches(trim(rated_kw), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(rated_kw) AS DOUBLE) END AS rated_kw,
       CASE WHEN regexp_matches(trim(expected_kwh_per_day), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(expected_kwh_per_day) AS DOUBLE) END AS expected_kwh_per_day,
       lower(trim(mount_type)) AS mount_type,
       CASE WHEN regexp_matches(trim(tilt_deg), '^[+-]?\d+$') THEN TRY_CAST(trim(tilt_deg) AS INTEGER) END AS tilt_deg,
       updated_at
FROM latest
