WITH cleaned AS MATERIALIZED $clean_daily_rows,
kept AS MATERIALIZED $kept_daily_rows,
strings AS (
    SELECT DISTINCT upload_id, raw_site_id, site_name, hw_id, inverter_name, reading_date, n
    FROM cleaned, range(1, 13) r(n)
    WHERE raw_site_id || site_name || hw_id || inverter_name || reading_date IS NOT NULL
        AND [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
            vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6][n] IS NOT NULL
),
unknown AS (
    SELECT upload_id FROM cleaned c
    ANTI JOIN sites s ON lower(c.site_name)
        = lower(regexp_replace(s.site_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
)
SELECT upload_id, IF(header_ok, 'completed', 'failed') AS status,
    (SELECT count(*) FROM cleaned WHERE upload_id = f.upload_id) AS rows_loaded,
    (SELECT count(*) FROM strings WHERE upload_id = f.upload_id) AS monitoring_rows,
    (SELECT count(*) FROM unknown WHERE upload_id = f.upload_id) AS site_issues,
    (SELECT count(*) FROM kept WHERE upload_id = f.upload_id) AS rows_kept
FROM $daily_header_check f
