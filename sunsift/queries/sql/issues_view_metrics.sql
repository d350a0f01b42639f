WITH page AS (FROM validation_issues ORDER BY issue_id DESC LIMIT 2000)
FROM (WITH validation_issues AS (FROM page) FROM $issue_metrics)
