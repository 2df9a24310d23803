-- uses: archive_rows
SELECT model, run_date, run_hour, h3_res, h3_index, valid_time::DATE AS valid_date, count(*) AS times,
       min(temperature_2m_c)::DOUBLE AS min_temp_c, avg(temperature_2m_c) AS mean_temp_c,
       max(temperature_2m_c)::DOUBLE AS max_temp_c, sum(precipitation_mm_6hr) AS rain_mm,
       max(wind_speed_10m_ms)::DOUBLE AS max_wind_ms
FROM archive_rows
GROUP BY ALL
