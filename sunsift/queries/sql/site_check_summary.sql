SELECT upload_id, count(*) AS total, count(site_id) AS passed, count(issue_type) AS failed
FROM $validate_staging_sites
GROUP BY upload_id
