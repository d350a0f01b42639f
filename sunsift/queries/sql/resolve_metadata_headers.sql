WITH fields(field, candidates) AS (VALUES
    ('site_name', ['projest name', 'project name', 'site', 'site name']),
    ('site_code', ['projest code', 'project code', 'code', 'site code']),
    ('commission_date', ['cod', 'commission date']),
    ('dc_kw', ['capacity (kwdc)', 'dc kw', 'capacity dc']),
    ('ac_kw', ['capacity (kwac)', 'ac kw', 'capacity ac']),
    ('manufacturer', ['module manufacturer', 'manufacturer']),
    ('inverter_name', ['inverter', 'inverter name']),
    ('mppt_no', ['mppt', 'mppt no']),
    ('strings_per_mppt', ['string per mppt', 'str/mppt', 'strings per mppt']),
    ('modules_per_string', ['module /string', 'mod/string', 'modules per string']),
    ('total_modules', ['total module', 'total modules']),
    ('module_wattage', ['module capacity', 'module w', 'module wattage']),
    ('dc_load_kw', ['dc load (kw)', 'dc load kw']),
    ('tilt_degrees', ['tilt', 'tilt°', 'tilt degrees']),
    ('azimuth_degrees', ['azimuth', 'az°', 'azimuth degrees']),
    ('mppt_range', ['mppt range', 'voltage range'])
),
titles AS (
    SELECT upload_id, unnest(stripped) AS title, generate_subscripts(stripped, 1) AS place
    FROM $stripped_sheet_rows
    WHERE kind = 'design' AND row_no = 1
)
SELECT f.upload_id, field, place::INT AS position, title
FROM (FROM (SELECT DISTINCT upload_id FROM metadata_sheet_rows), fields) f
LEFT JOIN titles t ON t.upload_id = f.upload_id AND list_contains(candidates, lower(title))
QUALIFY row_number() OVER (
    PARTITION BY f.upload_id, field ORDER BY list_position(candidates, lower(title)), place DESC
) = 1
