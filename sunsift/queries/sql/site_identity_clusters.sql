WITH RECURSIVE uses AS (
    SELECT DISTINCT lower(trim(site_name, ' ')) AS site_key,
        nullif(trim(raw_site_id, ' '), '') AS raw_id
    FROM raw_daily_staging
    WHERE site_key != ''
),
reached(site_key, other) AS (
    SELECT site_key, site_key FROM uses
    UNION
    SELECT r.site_key, b.site_key
    FROM reached r JOIN uses a ON a.site_key = r.other JOIN uses b USING (raw_id)
)
SELECT r.site_key, min(other) AS cluster_key,
    count(DISTINCT other) AS cluster_names, count(DISTINCT raw_id) AS cluster_raw_ids
FROM reached r JOIN uses u ON u.site_key = r.other
GROUP BY r.site_key
