-- How low and how unsteady each string with enough readings runs.
SELECT site_name, hw_id, inverter_name, string_number, count(*) AS readings,
    avg(deviation) AS mean_deviation, stddev_pop(deviation) AS spread
FROM $string_readings
GROUP BY ALL
HAVING readings >= 14
