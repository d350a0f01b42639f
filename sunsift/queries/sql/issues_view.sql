SELECT row_number() OVER (ORDER BY issue_id DESC)::INT AS position,
    issue_id, upload_id, row_no, site_name, hw_id, inverter_name, reading_date, mppt_no,
    issue_type, severity, issue_message, created_at
FROM validation_issues
QUALIFY position <= 2000 AND severity = 'error'
