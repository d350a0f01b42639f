WITH counted AS (
    SELECT *, (idc::DECIMAL(38, 4) * 10000)::HUGEINT AS ticks,
        first(ticks) OVER best AS best_ticks, first(strings_per_mppt) OVER best AS best_strings
    FROM $designed_trackers
    WHERE idc >= 0 AND strings_per_mppt > 0
    WINDOW best AS (PARTITION BY validated_id ORDER BY (ticks << 64) // strings_per_mppt DESC)
),
gaps AS (
    SELECT *, strings_per_mppt * best_ticks - ticks * best_strings AS missing
    FROM counted
    WHERE best_ticks > 0
)
SELECT validated_id, mppt_no, site_id, reading_date, strings_per_mppt,
    (missing // best_ticks + IF(2 * (missing % best_ticks) > best_ticks, 1, 0))::INT
        AS strings_down,
    dc_load_kw::DOUBLE * strings_down / strings_per_mppt AS lost_kw
FROM gaps
WHERE 2 * missing > best_ticks
