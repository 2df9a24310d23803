-- The rows of finest_level at depth 0, and every coarser level down to resolution 1.
-- Means are taken in whole numbers of each measure's last decimal place. Lengths are first cut to nine
-- further places, so that an exact half is not lost to floating-point noise.
WITH RECURSIVE levels AS (
    SELECT 0 AS depth, 1::BIGINT AS children, region_id, model, run_date, run_hour, h3_res, h3_index, valid_time,
           temperature_2m_c, temperature_850hpa_c, temp_diff_850hpa_2m_c,
           wind_speed_10m_ms, wind_direction_10m_deg, wind_speed_850hpa_ms, wind_direction_850hpa_deg,
           wind_shear_magnitude_ms, wind_shear_direction_deg,
           wind_u_10m_ms, wind_v_10m_ms, wind_u_850hpa_ms, wind_v_850hpa_ms,
           specific_humidity_gkg, moisture_flux_magnitude, moisture_flux_u, moisture_flux_v,
           pressure_msl_hpa, precipitation_mm_6hr, vertical_velocity_500hpa_pas,
           geopotential_500hpa_m, geopotential_anomaly_500hpa_m
    FROM finest_level
    UNION ALL
    SELECT depth + 1, children, region_id, model, run_date, run_hour, h3_res - 1, parent, valid_time,
           round(t2) / 10, round(t) / 10, round(stability) / 10,
           round(round(sqrt(u10 * u10 + v10 * v10), 9)) / 10, round((degrees(atan2(u10, v10)) + 180) % 360),
           round(round(sqrt(u * u + v * v), 9)) / 10, round((degrees(atan2(u, v)) + 180) % 360),
           round(round(sqrt((u - u10) ** 2 + (v - v10) ** 2), 9)) / 10,
           round((degrees(atan2(u - u10, v - v10)) + 180) % 360),
           round(u10) / 10, round(v10) / 10, round(u) / 10, round(v) / 10,
           round(q) / 1000, round(round(sqrt(qu * qu + qv * qv), 9)) / 10000, round(qu) / 10000, round(qv) / 10000,
           round(msl) / 10, round(rain) / 100, round(w) / 1000, round(z) / 10, round(anomaly) / 10
    FROM (
        SELECT depth, region_id, model, run_date, run_hour, h3_res, parent, valid_time, count(*) AS children,
               (sum(t) * count(t2) - sum(t2) * count(t)) / (count(t) * count(t2)) AS stability,
               sum(t2) / count(t2) AS t2, sum(t) / count(t) AS t, sum(q) / count(q) AS q,
               sum(u10) / count(u10) AS u10, sum(v10) / count(v10) AS v10,
               sum(u) / count(u) AS u, sum(v) / count(v) AS v, sum(qu) / count(qu) AS qu, sum(qv) / count(qv) AS qv,
               sum(msl) / count(msl) AS msl, sum(rain) / count(rain) AS rain, sum(w) / count(w) AS w,
               sum(z) / count(z) AS z, sum(anomaly) / count(anomaly) AS anomaly
        FROM (
            SELECT depth, region_id, model, run_date, run_hour, h3_res, valid_time,
                   (h3_index - (1::BIGINT << 52)) | (7::BIGINT << (45 - 3 * h3_res)) AS parent,
                   (temperature_2m_c * 1e1)::BIGINT AS t2, (temperature_850hpa_c * 1e1)::BIGINT AS t,
                   (wind_u_10m_ms * 1e1)::BIGINT AS u10, (wind_v_10m_ms * 1e1)::BIGINT AS v10,
                   (wind_u_850hpa_ms * 1e1)::BIGINT AS u, (wind_v_850hpa_ms * 1e1)::BIGINT AS v,
                   (moisture_flux_u * 1e4)::BIGINT AS qu, (moisture_flux_v * 1e4)::BIGINT AS qv,
                   (specific_humidity_gkg * 1e3)::BIGINT AS q, (pressure_msl_hpa * 1e1)::BIGINT AS msl,
                   (precipitation_mm_6hr * 1e2)::BIGINT AS rain, (vertical_velocity_500hpa_pas * 1e3)::BIGINT AS w,
                   (geopotential_500hpa_m * 1e1)::BIGINT AS z, (geopotential_anomaly_500hpa_m * 1e1)::BIGINT AS anomaly
            FROM levels WHERE h3_res > 1
        )
        GROUP BY depth, region_id, model, run_date, run_hour, h3_res, parent, valid_time
    )
)
SELECT * FROM levels
