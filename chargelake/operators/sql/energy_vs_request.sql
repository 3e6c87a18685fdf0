WITH {{layers:session_summary}},
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC) AS rn FROM session_meta
    ) WHERE rn = 1
),
requests AS (
    SELECT session_uid, kwh_requested FROM (
        SELECT session_uid, u.kwh_requested,
               row_number() OVER (PARTITION BY session_uid ORDER BY u.modified_at DESC NULLS LAST, u.kwh_requested DESC NULLS LAST) AS rn
        FROM (SELECT session_uid, unnest(user_inputs) AS u FROM latest)
        WHERE u IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.session_uid, s.site, l.user_id, s.energy_kwh, r.kwh_requested,
       s.energy_kwh / r.kwh_requested AS fulfilment, s.energy_kwh >= r.kwh_requested AS met
FROM session_summary s
LEFT JOIN latest l ON s.session_uid = l.session_uid
JOIN requests r ON s.session_uid = r.session_uid
WHERE r.kwh_requested > 0 AND s.energy_kwh IS NOT NULL AND NOT isnan(s.energy_kwh)
