WITH page AS (FROM validation_issues ORDER BY issue_id DESC LIMIT 2000),
choices AS (
    SELECT 'site' AS facet, site_name AS value FROM $string_monitoring WHERE site_name != ''
    UNION SELECT 'upload_id', upload_id::VARCHAR FROM page WHERE upload_id IS NOT NULL
    UNION SELECT 'severity', severity FROM page
    UNION SELECT 'issue_type', issue_type FROM page
)
SELECT facet, value, IF(
    facet = 'upload_id',
    row_number() OVER (PARTITION BY facet ORDER BY value DESC),
    row_number() OVER (PARTITION BY facet ORDER BY value)
)::INT AS position
FROM choices
