WITH days AS (
    SELECT *, greatest(idc_1, idc_2, idc_3, idc_4, idc_5, idc_6) AS best,
        bool_or(best > 0) OVER (PARTITION BY site_name, reading_date) AS site_producing
    FROM daily_validated_data
)
SELECT site_name, hw_id, inverter_name,
    min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS days,
    count(*) FILTER (site_producing)::INT AS days_site_producing
FROM (
    SELECT *, reading_date - row_number() OVER (
        PARTITION BY site_name, hw_id, inverter_name ORDER BY reading_date
    )::INT AS run
    FROM days
    WHERE best <= 0
)
GROUP BY site_name, hw_id, inverter_name, run
