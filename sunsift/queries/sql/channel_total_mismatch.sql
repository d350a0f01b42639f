WITH tests AS (
    SELECT staging_id, 'Current' AS measurement_type, idc_total AS reported,
        [v FOR v IN [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6] IF v IS NOT NULL] AS counted,
        1 AS divisor
    FROM raw_daily_staging
    UNION ALL
    SELECT staging_id, 'Voltage', vdc_avg,
        [v FOR v IN [vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6] IF v != 0] AS counted,
        len(counted)
    FROM raw_daily_staging
)
SELECT staging_id, measurement_type, reported,
    list_sum(counted)::DOUBLE / divisor AS from_channels, len(counted)::INT AS channels
FROM tests
WHERE len(counted) > 0
    AND abs(reported * divisor - list_sum(counted)) > 0.05 * divisor + 0.01 * abs(list_sum(counted))
