WITH {{layers:session_summary}}
SELECT site,
       CAST(date_trunc('month', session_dt) AS DATE) AS month,
       count(*) AS sessions,
       CAST(count_if(NOT is_idle_session) AS BIGINT) AS charging_sessions,
       count(DISTINCT station_id) AS active_stations,
       round(CASE WHEN count_if(energy_kwh IS NOT NULL AND TRY_CAST(energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
                  THEN sum(energy_kwh)
                  ELSE CAST(sum(TRY_CAST(energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END * 100.0::DOUBLE) / 100.0::DOUBLE AS energy_kwh,
       round(CAST(sum(CAST(duration_hr AS DECIMAL(28,6))) AS DOUBLE) * 100.0::DOUBLE) / 100.0::DOUBLE AS plugged_in_hr
FROM session_summary
GROUP BY 1, 2
