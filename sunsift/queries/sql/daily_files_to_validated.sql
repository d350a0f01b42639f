WITH raw_daily_staging AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY upload_id, row_no) AS staging_id, * FROM $clean_daily_rows
),
issues AS MATERIALIZED $validate_uploads
SELECT site_id,
    raw_site_id, site_name, hw_id, inverter_name, reading_date, has_rsds,
    idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
    vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6,
    upload_id AS source_upload_id,
    (SELECT count(*) FROM issues WHERE staging_id = w.staging_id AND severity = 'warning')
        AS warning_count,
    action
FROM $winning_rows w
