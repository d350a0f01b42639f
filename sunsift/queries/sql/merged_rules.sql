-- The rulebook after the design files, with new rules numbered like new sites.
WITH winners AS MATERIALIZED (
    SELECT c.*, site_id, min((upload_id, row_no)) OVER rule AS first_seen
    FROM $clean_metadata_rows c JOIN $merged_sites USING (site_name)
    WHERE inverter_name IS NOT NULL AND mppt_no IS NOT NULL
    WINDOW rule AS (PARTITION BY site_name, inverter_name, mppt_no)
    QUALIFY (upload_id, row_no) = max((upload_id, row_no)) OVER rule
)
SELECT w.*,
    coalesce(metadata_id, (1::BIGINT << 60) + row_number() OVER (ORDER BY first_seen))
        AS metadata_id,
    IF(r.metadata_id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN metadata_rulebook r USING (site_id, inverter_name, mppt_no)
UNION ALL BY NAME
SELECT *, 'kept' AS action
FROM metadata_rulebook ANTI JOIN winners USING (site_id, inverter_name, mppt_no)
