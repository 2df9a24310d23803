-- uses: boxed_rows
SELECT region_id, model,
       (row_number() OVER (PARTITION BY region_id, model ORDER BY valid_time, h3_index))::INT AS place,
       run_date, run_hour, h3_index, valid_time, lat, lon,
       temperature_2m_c, wind_speed_10m_ms, precipitation_mm_6hr, pressure_msl_hpa
FROM (FROM boxed_rows QUALIFY rank() OVER (PARTITION BY region_id, model ORDER BY run_date DESC, run_hour DESC) = 1)
QUALIFY place <= 100
