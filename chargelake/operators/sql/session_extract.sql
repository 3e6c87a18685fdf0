WITH {{layers:session_summary}}
SELECT session_uid, site, station_id, session_start_ts, session_dt, duration_min, duration_hr,
       energy_kwh, peak_power_kw, avg_power_kw, is_idle_session
FROM session_summary
