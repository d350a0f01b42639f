SELECT staging_id, upload_id, row_no, site_id, site_name, hw_id, t.inverter_name, t.reading_date,
    mppt_no, 'VDC_OUT_OF_RANGE' AS issue_type, coalesce(severity, 'warning') AS severity,
    concat(
        'VDC ', vdc, ' outside expected range ', mppt_v_min, '-', mppt_v_max, ' for MPPT ', mppt_no
    ) AS issue_message
FROM raw_daily_staging JOIN $mppt_readings t USING (staging_id)
LEFT JOIN validation_rule_config ON is_active AND rule_name = 'VDC_OUT_OF_RANGE'
WHERE upload_id IS NOT NULL AND mppt_v_min IS NOT NULL AND mppt_v_max IS NOT NULL
    AND vdc != 0 AND (vdc < mppt_v_min OR vdc > mppt_v_max)
