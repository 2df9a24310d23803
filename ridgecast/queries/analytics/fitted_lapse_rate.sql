-- uses: archive_rows
SELECT model, run_date, run_hour, archive_rows.h3_res, valid_time, count(*) AS cells,
       if(count(DISTINCT elev) > 1, 1000 * regr_slope(temperature_2m_c, elev), NULL) AS lapse_c_per_km,
       avg(temperature_2m_c) - lapse_c_per_km * avg(elev) / 1000 AS sea_level_c,
       if(count(DISTINCT elev) > 1 AND count(DISTINCT temperature_2m_c) > 1, corr(temperature_2m_c, elev) ** 2, NULL)
           AS r_squared
FROM archive_rows JOIN cell_terrain USING (h3_index)
WHERE temperature_2m_c IS NOT NULL AND isfinite(elev)
GROUP BY model, run_date, run_hour, archive_rows.h3_res, valid_time
