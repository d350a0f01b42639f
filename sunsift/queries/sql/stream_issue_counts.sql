SELECT timezone('UTC', date_trunc('hour', make_timestamp(epoch_us(created_at)))) AS hour_start,
    issue_type, severity, count(*) AS issues,
    min(issue_id) AS first_issue_id, max(issue_id) AS last_issue_id
FROM validation_issues
WHERE created_at IS NOT NULL
GROUP BY ALL
