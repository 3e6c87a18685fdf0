WITH {{layers:bronze}},
flags AS (
    SELECT try_strptime(reading_ts_raw, '%Y-%m-%dT%H:%M:%S%z') IS NULL AS bad_reading,
           try_strptime(session_start_ts, '%Y-%m-%dT%H:%M:%S.%f') IS NULL AS bad_start
    FROM bronze
)
SELECT CAST(count_if(bad_reading) AS BIGINT) AS bad_reading_ts,
       CAST(count_if(bad_start) AS BIGINT) AS bad_session_start,
       CAST(count_if(bad_reading OR bad_start) AS BIGINT) AS bad_rows,
       count_if(bad_reading OR bad_start) = 0 AS passed
FROM flags
