SELECT upload_id,
    bool_and(place IS NOT NULL) AS header_ok,
    coalesce(string_agg(title, ', ' ORDER BY n) FILTER (place IS NULL), '') AS missing_columns,
    (SELECT count(*) FROM daily_sheet_rows s WHERE s.upload_id = l.upload_id AND row_no > 1)
        AS data_rows
FROM $daily_layouts l
GROUP BY upload_id
