WITH links(table_name, column_name, ids) AS (
    SELECT 'metadata_rulebook', 'site_id', list(site_id) FROM metadata_rulebook
    UNION ALL SELECT 'site_alias', 'site_id', list(site_id) FROM site_alias
    UNION ALL SELECT 'inverter_alias', 'site_id', list(site_id) FROM inverter_alias
    UNION ALL SELECT 'daily_validated_data', 'site_id', list(site_id) FROM daily_validated_data
    UNION ALL SELECT 'validation_issues', 'site_id', list(site_id) FROM validation_issues
    UNION ALL SELECT 'raw_daily_staging', 'upload_id', list(upload_id) FROM raw_daily_staging
    UNION ALL SELECT 'raw_daily_history', 'upload_id', list(upload_id) FROM raw_daily_history
    UNION ALL SELECT 'validation_issues', 'upload_id', list(upload_id) FROM validation_issues
    UNION ALL
    SELECT 'daily_validated_data', 'source_upload_id', list(source_upload_id)
    FROM daily_validated_data
),
pointers AS (
    SELECT *, true AS present, id IS NOT NULL AND IF(
        column_name = 'site_id',
        id NOT IN (SELECT site_id FROM sites),
        id NOT IN (SELECT upload_id FROM upload_batch)
    ) AS orphan
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM links)
)
SELECT table_name, column_name, count(present) AS row_count,
    count(present) - count(id) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT id) FILTER (orphan) AS missing_ids
FROM links LEFT JOIN pointers USING (table_name, column_name)
GROUP BY table_name, column_name
