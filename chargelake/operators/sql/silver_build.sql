WITH {{layers:silver_sessions}}
SELECT 'charging_meter_readings' AS table_name, (SELECT count(*) FROM silver_readings) AS rows, 12 AS columns
UNION ALL
SELECT 'charging_sessions', (SELECT count(*) FROM silver_sessions), 12
