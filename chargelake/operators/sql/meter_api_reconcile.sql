WITH {{layers:silver_readings}},
metered AS (
    SELECT session_uid, site, session_dt, max(energy_delivered_kwh) AS m
    FROM silver_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
),
recorded AS (
    SELECT session_uid, site, timezone('UTC', connection_time) AS connected, kwh_delivered AS a
    FROM session_meta
    QUALIFY row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC) = 1
),
pairs AS (
    SELECT coalesce(metered.site, recorded.site) AS site,
           CAST(date_trunc('month', coalesce(session_dt, CAST(connected AS DATE))) AS DATE) AS month,
           metered.session_uid IS NOT NULL AS in_meter, recorded.session_uid IS NOT NULL AS in_api,
           CASE WHEN NOT isnan(m) AND NOT isnan(a) THEN m END AS m,
           CASE WHEN NOT isnan(m) AND NOT isnan(a) THEN a END AS a
    FROM metered FULL JOIN recorded USING (session_uid)
)
SELECT site, month,
       count(*) FILTER (in_meter AND in_api) AS matched,
       count(*) FILTER (NOT in_api) AS meter_only,
       count(*) FILTER (NOT in_meter) AS api_only,
       count(m) AS compared, sum(m) AS meter_kwh, sum(a) AS api_kwh, max(abs(m - a)) AS max_diff_kwh
FROM pairs
GROUP BY site, month
