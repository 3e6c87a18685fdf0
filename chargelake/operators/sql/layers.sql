-- layer: bronze
meter_files AS (
    SELECT *,
           regexp_extract(file_path, '[^/]*$') AS fname
    FROM meter_log
    WHERE ends_with(file_path, '.csv.gz')
),
bronze AS (
    SELECT charging_current_a, actual_pilot_a, voltage_v, charging_state,
           energy_delivered_kwh, power_kw, reading_ts_raw,
           regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 1) AS session_id,
           regexp_replace(
               regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2),
               '^(.{13})-(\d{2})-(\d{2})-(\d+)$', '\1:\2:\3.\4') AS session_start_ts,
           split_part(file_path, '/', 1) AS site,
           CAST(try_strptime(substr(regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2), 1, 10), '%Y-%m-%d') AS DATE) AS session_dt
    FROM meter_files
)
-- layer: silver_readings
silver_readings AS (
    SELECT concat_ws(':', site, session_id, session_start_ts) AS session_uid,
           site,
           session_id AS station_id,
           try_strptime(session_start_ts, '%Y-%m-%dT%H:%M:%S.%f') AS session_start_ts,
           try_strptime(reading_ts_raw, '%Y-%m-%dT%H:%M:%S%z') AS reading_ts,
           session_dt,
           TRY_CAST(charging_current_a AS DOUBLE) AS charging_current_a,
           TRY_CAST(actual_pilot_a AS DOUBLE) AS actual_pilot_a,
           TRY_CAST(voltage_v AS DOUBLE) AS voltage_v,
           charging_state,
           TRY_CAST(energy_delivered_kwh AS DOUBLE) AS energy_delivered_kwh,
           TRY_CAST(power_kw AS DOUBLE) AS power_kw
    FROM bronze
)
-- layer: silver_sessions
silver_sessions AS (
    SELECT session_uid, site, station_id, session_start_ts, session_dt,
           max(reading_ts) AS session_end_ts,
           (epoch(max(reading_ts)) - epoch(min(reading_ts))) / 60.0::DOUBLE AS duration_min,
           count(*) AS n_readings,
           max(energy_delivered_kwh) AS energy_delivered_kwh,
           max(power_kw) AS peak_power_kw,
           avg(power_kw) AS avg_power_kw,
           max(charging_current_a) AS peak_current_a
    FROM silver_readings
    GROUP BY session_uid, site, station_id, session_start_ts, session_dt
)
-- layer: session_summary
session_summary AS (
    SELECT session_uid, site, station_id, session_start_ts, session_end_ts, session_dt, n_readings,
           round(duration_min * 10.0::DOUBLE) / 10.0::DOUBLE AS duration_min,
           round(duration_min / 60.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS duration_hr,
           round(energy_delivered_kwh * 1000.0::DOUBLE) / 1000.0::DOUBLE AS energy_kwh,
           round(peak_power_kw * 100.0::DOUBLE) / 100.0::DOUBLE AS peak_power_kw,
           round(avg_power_kw * 100.0::DOUBLE) / 100.0::DOUBLE AS avg_power_kw,
           round(peak_current_a * 10.0::DOUBLE) / 10.0::DOUBLE AS peak_current_a,
           coalesce(energy_delivered_kwh, 0) <= 0.01 AS is_idle_session
    FROM silver_sessions
)
-- layer: daily_site_energy
daily_site_energy AS (
    SELECT site, session_dt,
           count(*) AS sessions,
           CAST(count_if(NOT is_idle_session) AS BIGINT) AS charging_sessions,
           count(DISTINCT station_id) AS active_stations,
           round(CASE WHEN count_if(energy_kwh IS NOT NULL AND TRY_CAST(energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
                      THEN sum(energy_kwh)
                      ELSE CAST(sum(TRY_CAST(energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END * 100.0::DOUBLE) / 100.0::DOUBLE
               AS total_energy_kwh,
           round(CASE WHEN count_if(energy_kwh IS NOT NULL AND TRY_CAST(energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
                      THEN sum(energy_kwh)
                      ELSE CAST(sum(TRY_CAST(energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END
                 / count(energy_kwh) * 1000.0::DOUBLE) / 1000.0::DOUBLE AS avg_energy_kwh,
           round(CAST(sum(CAST(duration_hr AS DECIMAL(28,6))) AS DOUBLE) * 100.0::DOUBLE) / 100.0::DOUBLE
               AS total_plugged_in_hr,
           round(CAST(sum(CAST(duration_min AS DECIMAL(28,6))) AS DOUBLE) / count(duration_min) * 10.0::DOUBLE) / 10.0::DOUBLE
               AS avg_session_min,
           round(max(peak_power_kw) * 100.0::DOUBLE) / 100.0::DOUBLE AS max_peak_power_kw
    FROM session_summary
    GROUP BY site, session_dt
)
