WITH files AS MATERIALIZED (
    SELECT upload_id, file_name, CASE
        WHEN file_name IS NULL OR starts_with(file_name, '~$')
            OR NOT (file_name ILIKE '%.xlsx' OR file_name ILIKE '%.xls') THEN 'ignored'
        WHEN header_ok THEN 'archived'
        ELSE 'failed' END AS outcome
    FROM $daily_header_check LEFT JOIN upload_batch USING (upload_id)
),
loaded AS MATERIALIZED (
    FROM $clean_daily_rows
    WHERE upload_id IN (SELECT upload_id FROM files WHERE outcome = 'archived')
),
kept AS (
    FROM loaded r
    WHERE NOT EXISTS (
        FROM (SELECT DISTINCT upload_id, site_name FROM loaded) s
        JOIN (SELECT DISTINCT upload_id, reading_date FROM loaded) d USING (upload_id)
        WHERE s.upload_id > r.upload_id
            AND s.site_name = r.site_name AND d.reading_date = r.reading_date
    )
)
SELECT *,
    (SELECT count(*) FROM loaded WHERE upload_id = f.upload_id) AS rows_loaded,
    (SELECT count(*) FROM kept WHERE upload_id = f.upload_id) AS rows_kept
FROM files f
