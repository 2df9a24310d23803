-- uses: archive_rows
SELECT run_date, run_hour, h3_index, valid_time, temperature_2m_c, wind_speed_10m_ms, precipitation_mm_6hr
FROM archive_rows
WHERE model = 'Altovane_GA' AND h3_res = 5 AND run_date >= DATE '2026-04-05'
