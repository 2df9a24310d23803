-- uses: corrected as base_measures, all_measures
-- The 22 measures of job_grid on job_targets.
SELECT region_id, h3_res, model, init_time, h3_index, init_time + to_hours(6 * step) AS valid_time,
       temperature_2m_c, temperature_850hpa_c, temp_diff_850hpa_2m_c,
       wind_speed_10m_ms, wind_direction_10m_deg, wind_speed_850hpa_ms, wind_direction_850hpa_deg,
       wind_shear_magnitude_ms, wind_shear_direction_deg,
       wind_u_10m_ms, wind_v_10m_ms, u AS wind_u_850hpa_ms, v AS wind_v_850hpa_ms,
       specific_humidity_gkg, moisture_flux_magnitude, moisture_flux_u, moisture_flux_v,
       pressure_msl_hpa, precipitation_mm_6hr, w AS vertical_velocity_500hpa_pas,
       z / 9.80665e0 AS geopotential_500hpa_m, geopotential_anomaly_500hpa_m
FROM all_measures
