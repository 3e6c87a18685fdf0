WITH {{layers:silver_readings}}
SELECT session_uid, reading_ts, charging_current_a, actual_pilot_a, charging_current_a - actual_pilot_a AS excess_a
FROM silver_readings
WHERE charging_current_a IS NOT NULL AND actual_pilot_a IS NOT NULL
  AND NOT isnan(charging_current_a) AND NOT isnan(actual_pilot_a)
  AND charging_current_a > actual_pilot_a
