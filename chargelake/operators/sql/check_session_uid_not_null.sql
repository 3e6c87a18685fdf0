WITH {{layers:silver_sessions}}
SELECT site, station_id, session_dt FROM silver_sessions WHERE session_uid IS NULL
