WITH lines AS (
    SELECT file_path, count(*) AS meter_rows FROM meter_log GROUP BY file_path
)
SELECT coalesce(l.file_path, m.file_path) AS file_path,
       CASE WHEN l.file_path IS NULL THEN 'unlisted'
            WHEN NOT ends_with(l.file_path, '.csv.gz') THEN 'ignored'
            WHEN NOT regexp_matches(regexp_extract(l.file_path, '[^/]*$'), '^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$') THEN 'bad_name'
            WHEN m.meter_rows IS NOT NULL THEN 'loaded'
            ELSE 'header_only' END AS status,
       CAST(coalesce(m.meter_rows, 0) AS BIGINT) AS rows,
       l.size_bytes
FROM landed_files l
FULL OUTER JOIN lines m ON l.file_path = m.file_path
