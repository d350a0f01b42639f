WITH corrected AS (
    FROM raw_daily_staging
    WHERE site_name || hw_id || inverter_name || reading_date IS NOT NULL
    QUALIFY staging_id
        = max(staging_id) OVER (PARTITION BY site_name, hw_id, inverter_name, reading_date)
),
daily_validated_data AS (
    SELECT *, staging_id AS validated_id, NULL AS site_id
    FROM corrected
    QUALIFY row_number() OVER (
        PARTITION BY site_name, hw_id, inverter_name ORDER BY reading_date DESC
    ) <= 3
)
SELECT site_name, hw_id, inverter_name, string_number,
    min(reading_date) AS first_date, max(reading_date) AS last_date,
    arg_max(deviation, reading_date) AS last_deviation
FROM $string_readings
GROUP BY ALL
HAVING count(*) FILTER (weak) = 3
