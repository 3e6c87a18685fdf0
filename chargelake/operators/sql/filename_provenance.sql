WITH {{layers:bronze}},
files AS (
    SELECT file_path, any_value(fname) AS fname, count(*) AS rows
    FROM meter_files
    GROUP BY file_path
)
SELECT file_path,
       split_part(file_path, '/', 1) AS site,
       regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 1) AS station_id,
       regexp_replace(regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2),
                      '^(.{13})-(\d{2})-(\d{2})-(\d+)$', '\1:\2:\3.\4') AS session_start_ts,
       CAST(try_strptime(substr(regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2), 1, 10), '%Y-%m-%d') AS DATE) AS session_dt,
       concat_ws(':', split_part(file_path, '/', 1),
                 regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 1),
                 regexp_replace(regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2),
                                '^(.{13})-(\d{2})-(\d{2})-(\d+)$', '\1:\2:\3.\4')) AS session_uid,
       rows
FROM files
