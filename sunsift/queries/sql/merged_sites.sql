-- The sites after the design files. New ones are numbered in order, far above any stored id.
WITH counting AS (
    SELECT c.* FROM $clean_metadata_rows c JOIN $design_row_fields USING (upload_id, row_no)
    WHERE site_name IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY upload_id, cell['site_name'])
),
winners AS MATERIALIZED (
    SELECT *, min((upload_id, row_no)) OVER (PARTITION BY site_name) AS first_seen
    FROM counting
    QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY upload_id DESC, row_no DESC) = 1
)
SELECT coalesce(s.site_id, (1::BIGINT << 60) + row_number() OVER (ORDER BY first_seen)) AS site_id,
    site_name, w.site_code, w.commission_date, w.dc_kw, w.ac_kw, w.manufacturer,
    IF(s.site_id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN sites s USING (site_name)
UNION ALL
SELECT site_id, site_name, site_code, commission_date, dc_kw, ac_kw, manufacturer, 'kept'
FROM sites ANTI JOIN winners USING (site_name)
