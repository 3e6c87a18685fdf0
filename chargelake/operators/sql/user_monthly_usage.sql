WITH {{layers:session_summary}},
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC) AS rn FROM session_meta
    ) WHERE rn = 1
)
SELECT l.user_id, CAST(date_trunc('month', s.session_dt) AS DATE) AS month, count(*) AS sessions,
       CASE WHEN count_if(s.energy_kwh IS NOT NULL AND TRY_CAST(s.energy_kwh AS DECIMAL(28,6)) IS NULL) > 0
            THEN sum(s.energy_kwh)
            ELSE CAST(sum(TRY_CAST(s.energy_kwh AS DECIMAL(28,6))) AS DOUBLE) END AS energy_kwh,
       count(DISTINCT s.site) AS sites
FROM session_summary s JOIN latest l ON s.session_uid = l.session_uid
WHERE l.user_id IS NOT NULL
GROUP BY ALL
