WITH {{layers:session_summary}}
SELECT session_start_ts, station_id, duration_min, energy_kwh, peak_power_kw, is_idle_session
FROM session_summary
ORDER BY session_start_ts DESC, session_uid
LIMIT 25
