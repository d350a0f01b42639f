SELECT raw_history_id, staging_id, upload_id, row_no,
    raw_site_id, site_name, hw_id, inverter_name, reading_date, has_rsds,
    idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
    vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6
FROM (
    FROM raw_daily_history
    UNION ALL BY NAME
    FROM raw_daily_staging ANTI JOIN raw_daily_history USING (upload_id, row_no)
    WHERE upload_id IS NOT NULL
    QUALIFY row_no IS NULL OR staging_id = min(staging_id) OVER (PARTITION BY upload_id, row_no)
)
