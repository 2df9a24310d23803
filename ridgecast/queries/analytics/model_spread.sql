-- uses: archive_rows
SELECT run_date, run_hour, h3_res, h3_index, valid_time, count(*) AS models,
       avg(temperature_2m_c) AS mean_temp_c, stddev_samp(temperature_2m_c) AS spread_c,
       max(temperature_2m_c)::DOUBLE - min(temperature_2m_c) AS range_c,
       first(model ORDER BY temperature_2m_c DESC, model) AS warmest_model
FROM archive_rows
WHERE temperature_2m_c IS NOT NULL
GROUP BY ALL
HAVING models > 1
