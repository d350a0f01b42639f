-- The last readable report of each visit to a string.
SELECT hw_id, inspected_on AS reading_date, string_number, arg_max(word, inspection_id) AS finding
FROM (
    SELECT *, lower(regexp_replace(finding, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS word
    FROM string_inspections
)
WHERE hw_id IS NOT NULL AND inspected_on IS NOT NULL AND string_number BETWEEN 1 AND 6
    AND word IN ('open_string', 'sensor_fault', 'shading', 'soiling', 'by_design', 'no_fault')
GROUP BY ALL
