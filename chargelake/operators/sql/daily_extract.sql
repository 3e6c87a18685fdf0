WITH {{layers:daily_site_energy}}
SELECT * FROM daily_site_energy ORDER BY session_dt, site
