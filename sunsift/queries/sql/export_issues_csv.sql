SELECT issue_id, upload_id, row_no,
    nullif(site_name, '') AS site_name, nullif(hw_id, '') AS hw_id,
    nullif(inverter_name, '') AS inverter_name, reading_date, mppt_no,
    nullif(issue_type, '') AS issue_type, severity, nullif(issue_message, '') AS issue_message,
    created_at
FROM validation_issues
WHERE severity = 'error'
