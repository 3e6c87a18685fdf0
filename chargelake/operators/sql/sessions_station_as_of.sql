WITH {{layers:session_summary}},
exports AS (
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
),
scd2 AS (
    SELECT site, station_id, max_pilot_a, evse_model, firmware, is_active, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY site, station_id ORDER BY updated_at) AS valid_to
    FROM kept
)
SELECT s.session_uid, s.site, s.station_id, s.session_start_ts,
       v.max_pilot_a, v.evse_model, v.firmware, v.is_active, v.valid_from
FROM session_summary s
LEFT JOIN scd2 v
  ON s.site = v.site AND s.station_id = v.station_id
 AND v.valid_from <= timezone('UTC', s.session_start_ts)
 AND (v.valid_to IS NULL OR timezone('UTC', s.session_start_ts) < v.valid_to)
