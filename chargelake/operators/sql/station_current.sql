SELECT site, station_id, max_pilot_a, evse_model, firmware, is_active, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, station_id ORDER BY updated_at DESC) AS rn FROM station_snapshots
) WHERE rn = 1
