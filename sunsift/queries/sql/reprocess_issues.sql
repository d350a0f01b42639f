WITH issues AS (
    SELECT upload_id, issue_type, true AS is_stored FROM validation_issues
    UNION ALL
    SELECT upload_id, issue_type, false FROM $validate_uploads
)
SELECT upload_id, issue_type, reprocessed,
    count(*) FILTER (is_stored) AS issues_before,
    count(*) FILTER (is_stored != reprocessed) AS issues_after
FROM (
    SELECT *, EXISTS (FROM raw_daily_staging WHERE upload_id = i.upload_id) AS reprocessed
    FROM issues i
)
GROUP BY ALL
