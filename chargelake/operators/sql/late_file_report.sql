WITH {{layers:bronze}},
files AS (
    SELECT file_path, max(file_modified_at) AS file_modified_at, any_value(fname) AS fname
    FROM meter_files
    GROUP BY file_path
),
keyed AS (
    SELECT file_path, file_modified_at,
           split_part(file_path, '/', 1) AS site,
           regexp_extract(fname, '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$', 2) AS stamp
    FROM files
),
timed AS (
    SELECT file_path, site,
           CAST(try_strptime(substr(stamp, 1, 10), '%Y-%m-%d') AS DATE) AS session_dt,
           file_modified_at,
           (epoch_us(file_modified_at)
            - epoch_us(timezone('UTC', try_strptime(regexp_replace(stamp, '^(.{13})-(\d{2})-(\d{2})-(\d+)$', '\1:\2:\3.\4'), '%Y-%m-%dT%H:%M:%S.%f'))))
           / 3600000000.0::DOUBLE AS delay_hours
    FROM keyed
)
SELECT * FROM timed WHERE delay_hours > 48.0
