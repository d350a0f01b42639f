-- The rows of both kinds of file, with their cells also stripped of outer white space.
SELECT *,
    [regexp_replace(c, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR c IN cells] AS stripped
FROM (
    SELECT 'daily' AS kind, * FROM daily_sheet_rows
    UNION ALL
    SELECT 'design', * FROM metadata_sheet_rows
)
