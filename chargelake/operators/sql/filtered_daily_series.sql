WITH {{layers:daily_site_energy}}
SELECT site, session_dt, total_energy_kwh, sessions, charging_sessions
FROM daily_site_energy
ORDER BY session_dt, site
