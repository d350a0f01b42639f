WITH errors AS MATERIALIZED (FROM $validate_uploads WHERE severity = 'error')
SELECT staging_id, upload_id, row_no, site_id, reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE
        WHEN EXISTS (FROM errors e WHERE e.upload_id = r.upload_id AND e.row_no = r.row_no)
            THEN 'error_issue'
        WHEN site_id IS NULL THEN 'no_site'
        WHEN site_name || hw_id || inverter_name || reading_date IS NULL THEN 'null_key'
        END AS reason
    FROM raw_daily_staging r JOIN $resolve_names USING (staging_id)
    WHERE upload_id IS NOT NULL
)
