SELECT site_name, hw_id, inverter_name,
    min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS days
FROM (
    SELECT *,
        [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6] AS channels,
        reading_date - row_number() OVER (
            PARTITION BY site_name, hw_id, inverter_name, channels ORDER BY reading_date
        )::INT AS run
    FROM daily_validated_data
)
WHERE len([v FOR v IN channels IF v != 0]) > 0
GROUP BY site_name, hw_id, inverter_name, channels, run
HAVING days >= 3
