SELECT upload_id, column_name,
    count(*) FILTER (cell = '') AS empty_cells,
    count(value) AS parsed_cells,
    count(*) FILTER (lost) AS lost_cells,
    first(cell ORDER BY repeats DESC, cell) FILTER (lost) AS top_lost_text
FROM (
    SELECT *, cell != '' AND value IS NULL AS lost,
        count(*) OVER (PARTITION BY upload_id, column_name, cell) AS repeats
    FROM $daily_cell_values
    WHERE n > 4
)
GROUP BY upload_id, column_name
