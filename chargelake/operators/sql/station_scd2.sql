WITH exports AS (
    SELECT DISTINCT ON (site, station_id, updated_at) site, station_id, max_pilot_a, evse_model, firmware, is_active, updated_at
    FROM station_snapshots
),
flagged AS (
    SELECT *, lag(struct_pack(max_pilot_a, evse_model, firmware, is_active)) OVER w AS prev
    FROM exports
    WINDOW w AS (PARTITION BY site, station_id ORDER BY updated_at)
),
kept AS (
    SELECT * FROM flagged
    WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(max_pilot_a, evse_model, firmware, is_active)
)
SELECT site, station_id, max_pilot_a, evse_model, firmware, is_active, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY site, station_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY site, station_id ORDER BY updated_at) IS NULL AS is_current
FROM kept
