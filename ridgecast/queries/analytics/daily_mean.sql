-- uses: archive_rows
SELECT model, h3_res, run_date, count(temperature_2m_c) AS n_values, avg(temperature_2m_c) AS mean_temp_c
FROM archive_rows
GROUP BY ALL
