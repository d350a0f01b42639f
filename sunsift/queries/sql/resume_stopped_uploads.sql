WITH issues AS MATERIALIZED $validate_uploads
SELECT u.upload_id, p.upload_id IS NOT NULL AS resumed,
    coalesce(p.status, u.status) AS status, coalesce(p.remarks, u.remarks) AS remarks,
    (SELECT count(*) FROM raw_daily_history WHERE upload_id = u.upload_id)
        + coalesce(raw_history_rows, 0) AS history_rows,
    IF(
        p.upload_id IS NOT NULL,
        (SELECT count(*) FROM issues WHERE upload_id = u.upload_id),
        (SELECT count(*) FROM validation_issues WHERE upload_id = u.upload_id)
    ) AS issue_rows
FROM upload_batch u
LEFT JOIN $process_daily_uploads p
    ON p.upload_id = u.upload_id AND file_type = 'daily_raw' AND u.status = 'loading'
