-- uses: archive_rows, measure_readings
WITH readings AS (
    SELECT model, run_date, run_hour, h3_res, count(DISTINCT measure) AS kinds, count(*) AS valued
    FROM measure_readings GROUP BY ALL
)
SELECT model, run_date, run_hour, h3_res, count(*) AS n_rows, count(DISTINCT h3_index) AS cells,
       count(DISTINCT valid_time) AS times, cells * times - n_rows AS absent_rows,
       coalesce(max(kinds), 0)::INT AS measures, measures * n_rows - coalesce(max(valued), 0) AS missing_values,
       count(*) FILTER (specific_humidity_gkg < 0) AS negative_humidity,
       count(*) FILTER (precipitation_mm_6hr < 0) AS negative_rain,
       count(*) FILTER (wind_direction_10m_deg NOT BETWEEN 0 AND 360 OR wind_direction_850hpa_deg NOT BETWEEN 0 AND 360
                        OR wind_shear_direction_deg NOT BETWEEN 0 AND 360) AS bad_directions
FROM archive_rows LEFT JOIN readings USING (model, run_date, run_hour, h3_res)
GROUP BY model, run_date, run_hour, h3_res
