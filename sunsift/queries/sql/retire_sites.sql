WITH tables(table_name, cascades) AS (VALUES
    ('sites', true), ('metadata_rulebook', true), ('site_alias', true), ('inverter_alias', true),
    ('daily_validated_data', false), ('validation_issues', false)
),
links AS (
    SELECT 'sites' AS holder, site_id FROM sites
    UNION ALL SELECT 'metadata_rulebook', site_id FROM metadata_rulebook
    UNION ALL SELECT 'site_alias', site_id FROM site_alias
    UNION ALL SELECT 'inverter_alias', site_id FROM inverter_alias
    UNION ALL SELECT 'daily_validated_data', site_id FROM daily_validated_data
    UNION ALL SELECT 'validation_issues', site_id FROM validation_issues
)
SELECT table_name, count(holder) AS rows_before,
    count(*) FILTER (commission_date < DATE '2013-01-01' AND cascades) AS rows_deleted,
    count(*) FILTER (commission_date < DATE '2013-01-01' AND NOT cascades) AS rows_unlinked,
    rows_before - rows_deleted AS rows_after
FROM tables LEFT JOIN links ON holder = table_name LEFT JOIN sites USING (site_id)
GROUP BY table_name
