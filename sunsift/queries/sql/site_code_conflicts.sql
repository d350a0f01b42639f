WITH coded AS MATERIALIZED (
    SELECT site_name, site_code, count(*) OVER (PARTITION BY site_code) AS sites_with_code
    FROM $merged_sites
    WHERE site_code IS NOT NULL
)
SELECT site_name, 'duplicate' AS problem, site_code, sites_with_code
FROM coded WHERE sites_with_code > 1
UNION ALL
SELECT site_name, 'too_long', site_code, sites_with_code
FROM coded WHERE length(site_code) > 50
