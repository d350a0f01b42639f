SELECT table_name, site_id, lower(trim(name, ' ')) AS name_key, mppt_no,
    count(*) AS row_count, min(id) AS winning_id
FROM (
    SELECT 'metadata_rulebook' AS table_name, site_id, inverter_name AS name, mppt_no,
        metadata_id AS id
    FROM metadata_rulebook
    UNION ALL
    SELECT 'sites', NULL, site_name, NULL, site_id FROM sites
    UNION ALL
    SELECT 'site_alias', NULL, raw_site_name, NULL, alias_id FROM site_alias WHERE is_active
    UNION ALL
    SELECT 'inverter_alias', site_id, raw_inverter_name, NULL, alias_id
    FROM inverter_alias WHERE is_active
)
GROUP BY ALL
HAVING row_count > 1
