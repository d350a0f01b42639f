WITH new_sites AS MATERIALIZED $merged_sites,
new_rules AS MATERIALIZED $merged_rules,
issues AS (
    SELECT *, true AS is_before FROM $validate_uploads
    UNION ALL
    SELECT *, false FROM (
        WITH sites AS (FROM new_sites), metadata_rulebook AS (FROM new_rules)
        FROM $validate_uploads
    )
)
SELECT upload_id, issue_type,
    count(*) FILTER (was) AS issues_before,
    count(*) FILTER (will_be) AS issues_after,
    count(*) FILTER (was AND NOT will_be) AS cleared,
    count(*) FILTER (will_be AND NOT was) AS raised
FROM (
    SELECT upload_id, issue_type, bool_or(is_before) AS was, bool_or(NOT is_before) AS will_be
    FROM issues
    GROUP BY upload_id, issue_type, staging_id, mppt_no
)
GROUP BY upload_id, issue_type
