WITH {{layers:session_summary}}
SELECT site,
       CAST(floor(duration_min / 30.0::DOUBLE) AS DOUBLE) * 30.0::DOUBLE AS bucket_start_min,
       count(*) AS sessions,
       CAST(count_if(is_idle_session) AS BIGINT) AS idle_sessions
FROM session_summary
GROUP BY 1, 2
