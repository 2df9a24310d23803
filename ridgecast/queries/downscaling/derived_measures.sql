-- uses: converted_nodes as base_measures, all_measures
SELECT model, init_time, step, lat, lon, temp_diff_850hpa_2m_c, wind_speed_10m_ms, wind_direction_10m_deg,
       wind_speed_850hpa_ms, wind_direction_850hpa_deg, wind_shear_magnitude_ms, wind_shear_direction_deg,
       moisture_flux_magnitude, moisture_flux_u, moisture_flux_v, geopotential_anomaly_500hpa_m
FROM all_measures
