WITH cells AS (
    SELECT split_part(file_path, '/', 1) AS site, 'charging_current_a' AS column_name, charging_current_a AS v FROM meter_log WHERE ends_with(file_path, '.csv.gz')
    UNION ALL SELECT split_part(file_path, '/', 1), 'actual_pilot_a', actual_pilot_a FROM meter_log WHERE ends_with(file_path, '.csv.gz')
    UNION ALL SELECT split_part(file_path, '/', 1), 'voltage_v', voltage_v FROM meter_log WHERE ends_with(file_path, '.csv.gz')
    UNION ALL SELECT split_part(file_path, '/', 1), 'energy_delivered_kwh', energy_delivered_kwh FROM meter_log WHERE ends_with(file_path, '.csv.gz')
    UNION ALL SELECT split_part(file_path, '/', 1), 'power_kw', power_kw FROM meter_log WHERE ends_with(file_path, '.csv.gz')
),
counted AS (
    SELECT site, column_name,
           CAST(count_if(v IS NOT NULL AND TRY_CAST(v AS DOUBLE) IS NULL) AS BIGINT) AS bad_values,
           CAST(count_if(isnan(TRY_CAST(v AS DOUBLE))) AS BIGINT) AS nan_values,
           CAST(count_if(v IS NULL) AS BIGINT) AS null_values
    FROM cells
    GROUP BY site, column_name
)
SELECT * FROM counted WHERE bad_values > 0 OR nan_values > 0 OR null_values > 0
