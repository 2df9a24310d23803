-- uses: boxed_rows
SELECT region_id, model, run_date, run_hour, count(*) AS hits,
       min(valid_time) AS first_time, max(valid_time) AS last_time, max(wind_shear_magnitude_ms) AS peak_ms,
       first(h3_index ORDER BY wind_shear_magnitude_ms DESC, h3_index) AS peak_index
FROM boxed_rows
WHERE wind_shear_magnitude_ms > 20
GROUP BY ALL
