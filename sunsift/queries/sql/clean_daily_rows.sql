SELECT upload_id, row_no,
    v[1] AS raw_site_id, v[2] AS site_name, v[3] AS hw_id, v[4] AS inverter_name,
    v[5]::DATE AS reading_date, v[6]::BOOLEAN AS has_rsds,
    r[1] AS idc_total, r[2] AS idc_1, r[3] AS idc_2, r[4] AS idc_3,
    r[5] AS idc_4, r[6] AS idc_5, r[7] AS idc_6,
    r[8] AS vdc_avg, r[9] AS vdc_1, r[10] AS vdc_2, r[11] AS vdc_3,
    r[12] AS vdc_4, r[13] AS vdc_5, r[14] AS vdc_6
FROM (
    SELECT upload_id, row_no, list(value ORDER BY n) AS v,
        v[7:]::DECIMAL(38, 4)[]::DECIMAL(14, 4)[] AS r
    FROM $daily_cell_values
    GROUP BY upload_id, row_no
)
