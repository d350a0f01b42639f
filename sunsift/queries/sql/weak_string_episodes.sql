SELECT site_name, hw_id, inverter_name, string_number,
    min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS days,
    avg(deviation) AS mean_deviation, min(deviation) AS worst_deviation,
    bool_or(next_date IS NULL) AS ongoing
FROM (
    SELECT *, lead(reading_date) OVER series AS next_date,
        reading_date - count(*) FILTER (weak) OVER series::INT AS run
    FROM $string_readings
    WINDOW series AS (
        PARTITION BY site_name, hw_id, inverter_name, string_number ORDER BY reading_date
    )
)
WHERE weak
GROUP BY site_name, hw_id, inverter_name, string_number, run
HAVING days >= 3
