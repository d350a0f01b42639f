SELECT upload_id, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    min(row_no) FILTER (value IS NULL OR trim(value, ' ') = '') AS first_row_no
FROM (
    SELECT upload_id, row_no,
        unnest(['site_name', 'hw_id', 'inverter_name', 'reading_date']) AS column_name,
        unnest([site_name, hw_id, inverter_name, reading_date::VARCHAR]) AS value
    FROM raw_daily_staging
)
GROUP BY ALL
