-- Each data row of the design files that have all fields, as maps from a field to its cell,
-- its cleaned text, and the text of its number.
WITH headers AS MATERIALIZED $resolve_metadata_headers,
cells AS (
    SELECT upload_id, row_no, field, cells[position] AS cell, stripped[position] AS text
    FROM $stripped_sheet_rows JOIN headers USING (upload_id)
    WHERE kind = 'design' AND row_no > 1
        AND upload_id NOT IN (SELECT upload_id FROM headers WHERE position IS NULL)
),
bounds AS (
    SELECT upload_id, row_no, ['mppt_v_min', 'mppt_v_max'][n], cell,
        IF(len(runs) >= 2, runs[n], NULL)
    FROM (SELECT *, regexp_extract_all(cell, '[0-9.]+') AS runs FROM cells), range(1, 3) r(n)
    WHERE field = 'mppt_range'
)
SELECT upload_id, row_no,
    map(list(field), list(cell)) AS cell,
    map(list(field), list(IF(lower(text) IN ('', 'nan'), NULL, text))) AS text,
    map(list(field), list(CASE
        WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN IF(abs(try_cast(digits AS DOUBLE)) < 1e-3, '0', digits) END)) AS number
FROM (SELECT *, replace(text, ',', '') AS digits FROM (FROM cells UNION ALL FROM bounds))
GROUP BY upload_id, row_no
