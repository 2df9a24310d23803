-- The rows of base_measures with everything that is derived from them.
SELECT *, temperature_850hpa_c - temperature_2m_c AS temp_diff_850hpa_2m_c,
       sqrt(wind_u_10m_ms ** 2 + wind_v_10m_ms ** 2) AS wind_speed_10m_ms,
       (degrees(atan2(wind_u_10m_ms + 0e0, wind_v_10m_ms + 0e0)) + 180) % 360 AS wind_direction_10m_deg,
       sqrt(u ** 2 + v ** 2) AS wind_speed_850hpa_ms,
       (degrees(atan2(u + 0e0, v + 0e0)) + 180) % 360 AS wind_direction_850hpa_deg,
       sqrt((u - wind_u_10m_ms) ** 2 + (v - wind_v_10m_ms) ** 2) AS wind_shear_magnitude_ms,
       (degrees(atan2(u - wind_u_10m_ms + 0e0, v - wind_v_10m_ms + 0e0)) + 180) % 360 AS wind_shear_direction_deg,
       specific_humidity_gkg * wind_u_10m_ms AS moisture_flux_u,
       specific_humidity_gkg * wind_v_10m_ms AS moisture_flux_v,
       sqrt(moisture_flux_u ** 2 + moisture_flux_v ** 2) AS moisture_flux_magnitude,
       z / 9.80665e0 - 5574 AS geopotential_anomaly_500hpa_m
FROM base_measures
