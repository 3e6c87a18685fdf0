WITH {{layers:silver_readings}},
spans AS (
    SELECT session_uid, site, station_id, epoch_us(min(reading_ts)) AS s, epoch_us(max(reading_ts)) AS e
    FROM silver_readings WHERE reading_ts IS NOT NULL
    GROUP BY ALL
)
SELECT a.site, a.station_id, a.session_uid AS session_uid_a, b.session_uid AS session_uid_b,
       CAST(floor((least(a.e, b.e) - greatest(a.s, b.s)) / 1000000) AS BIGINT) AS overlap_s
FROM spans a JOIN spans b
  ON a.site = b.site AND a.station_id = b.station_id AND a.session_uid < b.session_uid
 AND a.s <= b.e AND b.s <= a.e
