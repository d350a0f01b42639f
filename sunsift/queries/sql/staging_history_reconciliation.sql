WITH lines AS (
    SELECT upload_id, row_no, staging_id, raw_history_id,
        (raw_site_id, site_name, hw_id, inverter_name, reading_date, has_rsds,
         idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6) AS payload
    FROM (FROM raw_daily_staging UNION ALL BY NAME FROM raw_daily_history)
    WHERE upload_id IS NOT NULL AND row_no IS NOT NULL
),
pairs AS (
    SELECT upload_id,
        min(staging_id) IS NOT NULL AS staged, min(raw_history_id) IS NOT NULL AS copied,
        arg_min(payload, staging_id) IS NOT DISTINCT FROM arg_min(payload, raw_history_id) AS same
    FROM lines
    GROUP BY upload_id, row_no
)
SELECT upload_id,
    count(*) FILTER (NOT copied) AS only_staging,
    count(*) FILTER (NOT staged) AS only_history,
    count(*) FILTER (staged AND copied AND same) AS equal_rows,
    count(*) FILTER (staged AND copied AND NOT same) AS different_rows,
    only_staging = 0 AND different_rows = 0 AS fully_copied
FROM pairs
GROUP BY upload_id
HAVING bool_or(staged)
