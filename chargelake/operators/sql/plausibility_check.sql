WITH {{layers:session_summary}}
SELECT session_uid, site, station_id, energy_kwh, duration_hr
FROM session_summary
WHERE energy_kwh IS NOT NULL AND NOT isnan(energy_kwh) AND energy_kwh > 200 AND duration_hr <= 4
