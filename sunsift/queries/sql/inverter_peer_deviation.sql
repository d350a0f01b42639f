SELECT *, count(*) OVER site_day AS peers, median(load_ratio) OVER site_day AS site_median,
    100 * load_ratio / nullif(site_median, 0) AS percent_of_median,
    round(percent_of_median, 4) <= 90 AS is_low
FROM (
    SELECT validated_id, site_id, reading_date,
        sum(idc::DECIMAL(19, 4) * vdc)::DOUBLE / 1000 / sum(dc_load_kw)::DOUBLE AS load_ratio
    FROM $designed_trackers
    WHERE idc IS NOT NULL AND vdc IS NOT NULL AND dc_load_kw > 0
    GROUP BY ALL
)
WINDOW site_day AS (PARTITION BY site_id, reading_date)
QUALIFY peers >= 3 AND site_median > 0
