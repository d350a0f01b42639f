WITH raw_daily_staging AS (SELECT raw_history_id AS staging_id, * FROM raw_daily_history)
SELECT raw_history_id, upload_id, row_no, site_id, site_name, hw_id, inverter_name, reading_date
FROM raw_daily_staging h JOIN $resolve_names USING (staging_id)
ANTI JOIN daily_validated_data USING (site_name, hw_id, inverter_name, reading_date)
WHERE site_id IS NOT NULL AND hw_id || inverter_name || reading_date IS NOT NULL
    AND (
        SELECT bool_and(issue_type = 'SITE_NOT_FOUND') FROM validation_issues i
        WHERE severity = 'error' AND i.upload_id = h.upload_id AND i.row_no = h.row_no
    )
