WITH {{layers:silver_sessions}}
SELECT 'session_site' AS relation, site AS orphan_key FROM (
    SELECT DISTINCT site FROM silver_sessions WHERE site IS NOT NULL
    EXCEPT SELECT site FROM charging_sites)
UNION ALL
SELECT 'session_station', k FROM (
    SELECT DISTINCT concat_ws(':', site, station_id) AS k FROM silver_sessions WHERE site IS NOT NULL AND station_id IS NOT NULL
    EXCEPT SELECT concat_ws(':', site, station_id) FROM station_snapshots)
UNION ALL
SELECT 'meta_session', session_uid FROM (
    SELECT DISTINCT session_uid FROM session_meta WHERE session_uid IS NOT NULL
    EXCEPT SELECT session_uid FROM silver_sessions)
UNION ALL
SELECT 'meta_site', site FROM (
    SELECT DISTINCT site FROM session_meta WHERE site IS NOT NULL
    EXCEPT SELECT site FROM charging_sites)
UNION ALL
SELECT 'pv_system', k FROM (
    SELECT DISTINCT CAST(system_id AS VARCHAR) AS k FROM pv_readings WHERE system_id IS NOT NULL
    EXCEPT SELECT CAST(system_id AS VARCHAR) FROM pv_systems)
UNION ALL
SELECT 'pv_site', site FROM (
    SELECT DISTINCT site FROM pv_systems WHERE site IS NOT NULL
    EXCEPT SELECT site FROM charging_sites)
