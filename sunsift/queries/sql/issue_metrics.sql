SELECT grouping(upload_id) = 1 AS is_total, upload_id, count(*) AS total_issues,
    count(*) FILTER (severity = 'error') AS errors,
    count(*) FILTER (severity = 'warning') AS warnings,
    count(DISTINCT issue_type) AS issue_types,
    count(DISTINCT upload_id || '/' || row_no) FILTER (severity = 'error') AS rows_with_errors
FROM validation_issues
GROUP BY ROLLUP (upload_id)
