SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC) AS rn FROM session_meta
) WHERE rn = 1
