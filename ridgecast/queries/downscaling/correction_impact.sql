-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT model, init_time, (floor(elev / 500) * 500)::INT AS band_m, count(*) AS n_rows,
       count(DISTINCT h3_index) AS cells, avg(temperature_2m_c - uncorrected_c) AS mean_temp_shift_c,
       avg(wind_factor) AS mean_wind_factor, avg(humidity_factor) AS mean_humidity_factor,
       avg(rain_factor) AS mean_rain_factor
FROM corrected
GROUP BY ALL
