SELECT * FROM pv_readings
