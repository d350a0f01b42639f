WITH reported AS (
    SELECT DISTINCT site_id, hw_id, reading_date
    FROM daily_validated_data
    WHERE site_id IS NOT NULL AND list_count(
        [idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6]
    ) > 0
),
expected AS (
    SELECT site_id, hw_id, horizon,
        unnest(generate_series(min(reading_date), horizon, INTERVAL 1 DAY))::DATE AS reading_date
    FROM reported, (SELECT max(reading_date) AS horizon FROM daily_validated_data)
    GROUP BY site_id, hw_id, horizon
)
SELECT site_id, hw_id, min(reading_date) AS first_missing, max(reading_date) AS last_missing,
    count(*)::INT AS days, bool_or(reading_date = horizon) AS still_missing
FROM (
    SELECT *, reading_date
        - row_number() OVER (PARTITION BY site_id, hw_id ORDER BY reading_date)::INT AS run
    FROM expected ANTI JOIN reported USING (site_id, hw_id, reading_date)
)
GROUP BY site_id, hw_id, run
