SELECT site_name, hw_id, inverter_name, reading_date,
    count(*) AS row_count,
    count(DISTINCT [upload_id]) AS upload_count,
    row_count > upload_count AS repeated_in_upload,
    count(DISTINCT
        [idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6]
    ) AS version_count
FROM raw_daily_staging
WHERE site_name || hw_id || inverter_name || reading_date IS NOT NULL
GROUP BY site_name, hw_id, inverter_name, reading_date
HAVING row_count > 1
