SELECT site_name, hw_id, inverter_name, string_number, reading_date, deviation,
    median(deviation) OVER recent AS baseline, count(*) OVER recent::INT AS baseline_days
FROM $string_readings
WINDOW recent AS (
    PARTITION BY site_name, hw_id, inverter_name, string_number
    ORDER BY reading_date - DATE '1970-01-01' RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_days >= 7 AND round(deviation - baseline, 4) <= -10
