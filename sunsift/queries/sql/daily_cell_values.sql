-- Each cell of the daily files with a whole header, and the text of its value if it has one.
WITH cells AS (
    SELECT upload_id, row_no, n, column_name, coalesce(stripped[place], '') AS cell
    FROM $stripped_sheet_rows JOIN $daily_layouts USING (upload_id)
    WHERE kind = 'daily' AND row_no > 1
        AND upload_id IN (SELECT upload_id FROM $daily_header_check WHERE header_ok)
)
SELECT *, CASE
    WHEN n <= 4 THEN CASE WHEN lower(cell) NOT IN ('', 'nan') THEN cell END
    WHEN column_name = 'reading_date' THEN CASE
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND cell NOT LIKE '0000%'
        THEN try_cast(cell[:10] AS DATE)::VARCHAR END
    WHEN column_name = 'has_rsds' THEN CASE
        WHEN lower(cell) IN ('true', 'yes', 'y', '1') THEN 'true'
        WHEN lower(cell) IN ('false', 'no', 'n', '0') THEN 'false' END
    WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE
        WHEN abs(try_cast(cell AS DOUBLE)) < 1e-5 THEN '0'
        WHEN abs(try_cast(cell AS DECIMAL(38, 4))) < 1e10 THEN cell END
    END AS value
FROM cells
