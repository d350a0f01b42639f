SELECT row_number() OVER (
    ORDER BY upload_id DESC, raw_site_id DESC, site_name DESC, hw_id DESC, inverter_name DESC,
        reading_date DESC, string_number DESC, measurement_type DESC
)::INT AS position, *
FROM $string_monitoring
QUALIFY position <= 2000 AND is_anomaly AND measurement_type = 'Current'
