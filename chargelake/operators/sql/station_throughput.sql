WITH {{layers:session_summary}}
SELECT station_id,
       count(*) AS sessions,
       round(CASE WHEN count_if(energy_kwh IS NOT NULL AND TRY_CAST(energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
                  THEN sum(energy_kwh)
                  ELSE CAST(sum(TRY_CAST(energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END * 10.0::DOUBLE) / 10.0::DOUBLE AS energy_kwh,
       round(CAST(sum(CAST(duration_min AS DECIMAL(28,6))) AS DOUBLE) / count(duration_min)) AS avg_min
FROM session_summary
GROUP BY station_id
ORDER BY energy_kwh DESC NULLS LAST, station_id
