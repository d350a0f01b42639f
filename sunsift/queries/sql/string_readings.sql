-- One row per validated row and string that has a current.
SELECT validated_id, site_id, site_name, hw_id, inverter_name, reading_date,
    n::INT AS string_number,
    [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6][n] AS idc,
    [vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6][n] AS vdc,
    greatest(idc_1, idc_2, idc_3, idc_4, idc_5, idc_6) AS best,
    IF(best = 0, 0, 100 * (idc - best)::DOUBLE / best::DOUBLE) AS deviation,
    round(deviation, 4) <= -10 AS weak
FROM daily_validated_data, range(1, 7) r(n)
WHERE idc IS NOT NULL
