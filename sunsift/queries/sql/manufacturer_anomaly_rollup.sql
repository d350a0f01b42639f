SELECT level,
    IF(level = 'all', NULL, s.manufacturer) AS manufacturer,
    IF(level = 'year', year(commission_date)::INT, NULL) AS commission_year,
    count(DISTINCT site_id) AS site_count, count(*) AS readings,
    count(*) FILTER (weak) AS weak_readings, avg(weak::INT) AS weak_share
FROM $string_readings JOIN sites s USING (site_id),
    (VALUES ('year'), ('manufacturer'), ('all')) l(level)
GROUP BY 1, 2, 3
