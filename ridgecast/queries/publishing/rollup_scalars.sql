-- uses: every_stored_level as finest_level, rolled_up
SELECT model, run_date, run_hour, h3_res, h3_index, valid_time, children,
       temperature_2m_c, temperature_850hpa_c, specific_humidity_gkg, pressure_msl_hpa, precipitation_mm_6hr,
       vertical_velocity_500hpa_pas, geopotential_500hpa_m, geopotential_anomaly_500hpa_m
FROM rolled_up WHERE depth = 1
