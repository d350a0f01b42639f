SELECT validated_id,
    row_number() OVER (ORDER BY reading_date DESC, validated_id DESC)::INT AS position,
    site_name, hw_id, inverter_name, reading_date, idc_total, vdc_avg, source_upload_id, updated_at
FROM daily_validated_data
QUALIFY position <= 500
