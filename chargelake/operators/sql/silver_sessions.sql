WITH {{layers:silver_sessions}}
SELECT * FROM silver_sessions
