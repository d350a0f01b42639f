-- The outcome of each design file, without the wording of a failure.
WITH cleaned AS MATERIALIZED (
    SELECT c.*, cell['site_name'] AS site_cell,
        site_name || inverter_name || mppt_no IS NOT NULL AS usable,
        upload_id = min(upload_id) OVER (PARTITION BY site_name)
            AND site_name NOT IN (SELECT site_name FROM sites) AS is_new
    FROM $clean_metadata_rows c JOIN $design_row_fields USING (upload_id, row_no)
),
files AS (
    SELECT upload_id, IF(count(position) = 16, 'completed', 'failed') AS status
    FROM $resolve_metadata_headers
    GROUP BY upload_id
)
SELECT upload_id, status,
    count(DISTINCT site_cell) FILTER (site_name IS NOT NULL) AS sites_count,
    count(DISTINCT site_name) FILTER (is_new) AS new_sites,
    count(*) FILTER (usable) AS rulebook_count,
    count(*) FILTER (NOT usable) AS skipped,
    CASE WHEN status = 'completed' THEN format(
        'Sites: {} loaded/updated. Rulebook rows: {} loaded/updated. Skipped: {}.',
        sites_count, rulebook_count, skipped
    ) END AS remarks
FROM files LEFT JOIN cleaned USING (upload_id)
GROUP BY upload_id, status
