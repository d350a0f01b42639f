WITH means AS (
    SELECT upload_id, raw_site_id, site_name, hw_id, inverter_name, reading_date,
        n::INT AS string_number, measurement_type,
        avg(IF(
            measurement_type = 'Current',
            [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6][n],
            [vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6][n]
        )) AS avg_value
    FROM raw_daily_staging, range(1, 7) r(n), (VALUES ('Current'), ('Voltage')) t(measurement_type)
    WHERE upload_id || raw_site_id || site_name || hw_id || inverter_name || reading_date
        IS NOT NULL
    GROUP BY ALL
    HAVING avg_value IS NOT NULL
),
compared AS (
    SELECT *,
        max(avg_value) FILTER (measurement_type = 'Current') OVER inverter_day AS max_current,
        max(avg_value) FILTER (measurement_type = 'Voltage') OVER inverter_day AS max_voltage,
        IF(measurement_type = 'Current', max_current, max_voltage) AS best,
        IF(best = 0, 0, round(100 * (avg_value - best) / best, 4)) + 0 AS deviation_percent
    FROM means
    WINDOW inverter_day AS (
        PARTITION BY upload_id, raw_site_id, site_name, hw_id, inverter_name, reading_date
    )
)
SELECT * EXCLUDE (best),
    deviation_percent <= IF(measurement_type = 'Current', -10, -5) AS is_anomaly,
    CASE WHEN measurement_type = 'Voltage' OR deviation_percent > 0 THEN 'out of scope'
        WHEN deviation_percent <= -30 THEN '2 Strings Down or No Anomaly'
        WHEN deviation_percent <= -20 THEN '1 String Down and 1 String Producing Less'
        WHEN deviation_percent <= -10 THEN '1 String Down or No Anomaly'
        WHEN deviation_percent < 0 THEN 'Producing Less'
        ELSE 'No Anomaly' END AS current_category
FROM compared
