WITH {{layers:daily_site_energy}}
SELECT CASE WHEN count_if(total_energy_kwh IS NOT NULL AND TRY_CAST(total_energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
            THEN sum(total_energy_kwh)
            ELSE CAST(sum(TRY_CAST(total_energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END AS total_kwh,
       CAST(sum(sessions) AS BIGINT) AS total_sessions,
       CAST(sum(charging_sessions) AS BIGINT) AS charging_sessions,
       CAST(max(active_stations) AS BIGINT) AS stations,
       round(CAST(sum(CAST(avg_session_min AS DECIMAL(28,6))) AS DOUBLE) / count(avg_session_min)) AS avg_session_min
FROM daily_site_energy
