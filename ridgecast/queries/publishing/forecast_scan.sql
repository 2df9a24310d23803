-- uses: archive_rows, measure_readings
SELECT archive_rows.*, coalesce(measures, 0)::INT AS stored_measures
FROM archive_rows
LEFT JOIN (SELECT model, count(DISTINCT measure) AS measures FROM measure_readings GROUP BY ALL) USING (model)
