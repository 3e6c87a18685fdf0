WITH {{layers:session_summary}},
ranked AS (
    SELECT site, session_uid, station_id, energy_kwh,
           row_number() OVER (PARTITION BY site ORDER BY energy_kwh DESC, session_uid) AS rank
    FROM session_summary
    WHERE energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)
)
SELECT site, CAST(rank AS INTEGER) AS rank, session_uid, station_id, energy_kwh
FROM ranked
WHERE rank <= 10
