WITH days AS MATERIALIZED (
    SELECT make_timestamp(epoch_us(created_at))::DATE AS issue_date, issue_type, count(*) AS issues,
        count(*) FILTER (severity = 'error') AS errors,
        count(*) FILTER (severity = 'warning') AS warnings,
        count(DISTINCT lower(trim(site_name, ' '))) AS sites_affected
    FROM validation_issues
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
    sum(IF(d.issue_date - e.issue_date <= 6, e.issues, 0))::BIGINT AS issues_7d,
    sum(IF(d.issue_date - e.issue_date > 6, e.issues, 0))::BIGINT AS issues_prior_7d
FROM days d
JOIN days e ON e.issue_type = d.issue_type AND d.issue_date - e.issue_date BETWEEN 0 AND 13
GROUP BY ALL
