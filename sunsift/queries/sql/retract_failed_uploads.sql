WITH tables(table_name, cascades) AS (VALUES
    ('upload_batch', true), ('raw_daily_staging', true), ('validation_issues', true),
    ('raw_daily_history', false), ('daily_validated_data', false)
),
links AS (
    SELECT 'upload_batch' AS holder, upload_id FROM upload_batch
    UNION ALL SELECT 'raw_daily_staging', upload_id FROM raw_daily_staging
    UNION ALL SELECT 'validation_issues', upload_id FROM validation_issues
    UNION ALL SELECT 'raw_daily_history', upload_id FROM raw_daily_history
    UNION ALL SELECT 'daily_validated_data', source_upload_id FROM daily_validated_data
)
SELECT table_name, count(holder) AS rows_before,
    count(*) FILTER (status = 'failed' AND cascades) AS rows_deleted,
    count(*) FILTER (status = 'failed' AND NOT cascades) AS rows_unlinked,
    rows_before - rows_deleted AS rows_after
FROM tables LEFT JOIN links ON holder = table_name LEFT JOIN upload_batch USING (upload_id)
GROUP BY table_name
