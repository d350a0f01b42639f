WITH found AS (
    SELECT *, 'MISSING_DATE' AS issue_type, 'Reading date is missing or invalid.' AS issue_message
    FROM raw_daily_staging
    WHERE reading_date IS NULL
    UNION ALL
    SELECT *, 'MISSING_REQUIRED_VALUE',
        'Required field missing: site_name, hw_id, inverter_name, or date.'
    FROM raw_daily_staging
    WHERE site_name || hw_id || inverter_name || reading_date IS NULL
        OR '' IN (trim(site_name, ' '), trim(hw_id, ' '), trim(inverter_name, ' '))
    UNION ALL
    SELECT *, 'NEGATIVE_VALUE', 'Negative IDC or VDC value found.'
    FROM raw_daily_staging
    WHERE 0 > list_min(
        [idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6]
    )
)
SELECT staging_id, upload_id, row_no, site_name, hw_id, inverter_name, reading_date,
    issue_type, coalesce(severity, 'error') AS severity, issue_message
FROM found LEFT JOIN validation_rule_config ON is_active AND rule_name = issue_type
WHERE upload_id IS NOT NULL
