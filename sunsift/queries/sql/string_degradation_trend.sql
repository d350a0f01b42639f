SELECT site_name, hw_id, inverter_name, string_number, count(*) AS readings,
    max(reading_date) AS last_date, avg(deviation) AS mean_deviation,
    regr_slope(deviation, reading_date - DATE '1970-01-01') AS slope_per_day
FROM $string_readings
WHERE best > 0
GROUP BY ALL
HAVING readings >= 14
