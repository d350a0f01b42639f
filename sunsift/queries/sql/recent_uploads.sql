SELECT upload_id, row_number() OVER (ORDER BY upload_id DESC)::INT AS position,
    file_name, file_type, uploaded_by, loaded_at, status, remarks,
    count(*) OVER () AS shown_total,
    count(*) FILTER (status = 'completed') OVER () AS shown_completed,
    count(*) FILTER (status = 'failed') OVER () AS shown_failed
FROM (FROM upload_batch ORDER BY upload_id DESC LIMIT 100)
