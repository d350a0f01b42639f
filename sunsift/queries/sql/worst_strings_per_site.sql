SELECT site_id, row_number() OVER (
    PARTITION BY site_id ORDER BY lost_amp_days DESC, hw_id, inverter_name, string_number
)::INT AS position, * EXCLUDE (site_id)
FROM (
    SELECT site_id, hw_id, inverter_name, string_number,
        count(*) AS readings, count(*) FILTER (weak) AS weak_readings,
        sum(best - idc) FILTER (weak)::DECIMAL(25, 4) AS lost_amp_days
    FROM $string_readings
    WHERE site_id IS NOT NULL
    GROUP BY ALL
    HAVING weak_readings > 0
)
QUALIFY position <= 5
