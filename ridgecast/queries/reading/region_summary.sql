-- uses: boxed_rows
SELECT region_id, model, run_date, run_hour, valid_time, count(*) AS cells,
       min(temperature_2m_c)::DOUBLE AS min_temp_c, avg(temperature_2m_c) AS mean_temp_c,
       max(temperature_2m_c)::DOUBLE AS max_temp_c, avg(precipitation_mm_6hr) AS mean_rain_mm,
       max(wind_speed_10m_ms)::DOUBLE AS max_wind_ms, avg(wind_u_10m_ms) AS mean_u_ms, avg(wind_v_10m_ms) AS mean_v_ms
FROM boxed_rows
GROUP BY ALL
