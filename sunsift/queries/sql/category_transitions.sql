WITH labelled AS MATERIALIZED (
    SELECT *, CASE
        WHEN round(deviation, 4) <= -30 THEN '2 Strings Down or No Anomaly'
        WHEN round(deviation, 4) <= -20 THEN '1 String Down and 1 String Producing Less'
        WHEN round(deviation, 4) <= -10 THEN '1 String Down or No Anomaly'
        WHEN round(deviation, 4) < 0 THEN 'Producing Less'
        WHEN round(deviation, 4) = 0 THEN 'No Anomaly'
        ELSE 'out of scope' END AS category
    FROM $string_readings
)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS share
FROM labelled a
JOIN (SELECT * REPLACE (reading_date - 1 AS reading_date) FROM labelled) b
    USING (site_name, hw_id, inverter_name, reading_date, string_number)
GROUP BY a.category, b.category
