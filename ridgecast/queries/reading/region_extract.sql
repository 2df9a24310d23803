-- uses: boxed_rows
SELECT region_id, model, run_date, run_hour, h3_index, valid_time, lat, lon,
       temperature_2m_c, wind_speed_10m_ms, pressure_msl_hpa
FROM boxed_rows
