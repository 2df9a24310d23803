-- uses: converted_nodes
SELECT model, init_time, step, lat, lon, temperature_2m_c, temperature_850hpa_c, pressure_msl_hpa,
       specific_humidity_gkg, apcp * 1000 AS precipitation_mm_6hr, z / 9.80665e0 AS geopotential_500hpa_m
FROM converted_nodes
