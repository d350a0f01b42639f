SELECT upload_id, count(*) AS row_count,
    min(reading_date) AS first_date, max(reading_date) AS last_date,
    count(DISTINCT site_name) AS site_count, count(DISTINCT reading_date) AS date_count,
    count(*) FILTER (keyed)
        - count(DISTINCT (site_name, hw_id, inverter_name, reading_date)) FILTER (keyed)
        AS repeated_rows
FROM (
    SELECT *, site_name || hw_id || inverter_name || reading_date IS NOT NULL AS keyed
    FROM $clean_daily_rows
)
GROUP BY upload_id
