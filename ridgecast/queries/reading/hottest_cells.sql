-- uses: archive_rows
SELECT model, run_date, run_hour,
       (row_number() OVER (PARTITION BY model, run_date, run_hour
                           ORDER BY valid_time, temperature_2m_c DESC NULLS LAST, h3_index))::INT AS place,
       h3_index, valid_time, lat, lon, temperature_2m_c, wind_speed_10m_ms, precipitation_mm_6hr, pressure_msl_hpa
FROM archive_rows LEFT JOIN hex_cells USING (h3_index)
WHERE archive_rows.h3_res = 5
QUALIFY place <= 20
