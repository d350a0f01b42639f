SELECT staging_id, upload_id, row_no, site_id, site_name, hw_id, inverter_name, reading_date,
    'INVERTER_NOT_FOUND' AS issue_type, coalesce(severity, 'error') AS severity,
    'Inverter not found in metadata_rulebook or inverter_alias: '
        || coalesce(inverter_name, '[blank]') AS issue_message
FROM raw_daily_staging JOIN $resolve_names USING (staging_id)
LEFT JOIN validation_rule_config ON is_active AND rule_name = 'INVERTER_NOT_FOUND'
WHERE upload_id IS NOT NULL AND site_match != 'none' AND inverter_match = 'none'
