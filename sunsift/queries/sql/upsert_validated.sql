WITH winners AS MATERIALIZED $winning_rows
SELECT site_id,
    raw_site_id, site_name, hw_id, inverter_name, reading_date, has_rsds,
    idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
    vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6,
    source_upload_id, action
FROM (
    SELECT *, upload_id AS source_upload_id FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS action
    FROM daily_validated_data
    ANTI JOIN winners USING (site_name, hw_id, inverter_name, reading_date)
)
