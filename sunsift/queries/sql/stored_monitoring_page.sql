WITH loaded AS MATERIALIZED $replace_date_site,
page AS MATERIALIZED (
    WITH raw_daily_staging AS (FROM loaded)
    SELECT row_number() OVER (
        ORDER BY upload_id DESC, raw_site_id DESC, site_name DESC, hw_id DESC, inverter_name DESC,
            reading_date DESC, string_number DESC, measurement_type DESC
    )::INT AS position, * EXCLUDE (raw_site_id)
    FROM $string_monitoring
    QUALIFY position <= 2000
)
SELECT *, count(*) OVER site AS total_strings,
    count(*) FILTER (is_anomaly) OVER site AS anomalies,
    avg(deviation_percent) OVER site AS avg_deviation
FROM page
WHERE measurement_type = 'Current'
WINDOW site AS (PARTITION BY site_name)
