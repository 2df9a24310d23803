-- uses: landed_nodes as job_grid, trusted_readings
-- The landed nodes with their variables in published units.
SELECT *, t2 - if(avg(t2) OVER run > 200, 273.15e0, 0) AS temperature_2m_c,
       t - if(avg(t) OVER run > 200, 273.15e0, 0) AS temperature_850hpa_c,
       msl / if(avg(msl) OVER run > 50000, 100, 1) AS pressure_msl_hpa,
       q * if(avg(q) OVER run < 1, 1000, 1) AS specific_humidity_gkg,
       u10 AS wind_u_10m_ms, v10 AS wind_v_10m_ms
FROM trusted_readings
PIVOT (max(reading) FOR var_name IN ('t2', 'u10', 'v10', 'apcp', 'msl', 'q', 't', 'u', 'v', 'w', 'z'))
WINDOW run AS (PARTITION BY model, init_time)
