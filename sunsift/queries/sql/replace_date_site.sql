WITH cleaned AS MATERIALIZED $clean_daily_rows
SELECT staging_id, upload_id, row_no,
    raw_site_id, site_name, hw_id, inverter_name, reading_date, has_rsds,
    idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
    vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6
FROM raw_daily_staging r
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT upload_id, site_name FROM cleaned) s
    JOIN (SELECT DISTINCT upload_id, reading_date FROM cleaned) d USING (upload_id)
    WHERE s.site_name = r.site_name AND d.reading_date = r.reading_date
)
UNION ALL
SELECT NULL, * FROM $kept_daily_rows
