WITH {{layers:silver_readings}}
SELECT * FROM silver_readings
