-- uses: archive_rows
SELECT model, run_date, run_hour,
       (row_number() OVER (PARTITION BY model, run_date, run_hour
                           ORDER BY wind_shear_magnitude_ms DESC, h3_index, valid_time))::INT AS place,
       h3_index, valid_time, lat, lon, wind_shear_magnitude_ms, temp_diff_850hpa_2m_c
FROM archive_rows LEFT JOIN hex_cells USING (h3_index)
WHERE archive_rows.h3_res = 5 AND wind_shear_magnitude_ms > 20
QUALIFY place <= 20
