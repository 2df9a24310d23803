-- uses: regridded
-- The terrain factors, lapse rates and converted, corrected measures.
WITH placed AS (
    SELECT *, elev - z_ref AS dz, abs(aspect - (degrees(atan2(u10 + 0e0, v10 + 0e0)) + 180) % 360) % 360 AS apart
    FROM regridded JOIN job_targets USING (region_id, h3_res, h3_index)
), factors AS (
    SELECT *,
           CASE WHEN dz + slope IS NOT NULL THEN
               greatest(1 + 0.3 * dz / 1000, 0.1) * (1 + 0.3 * least(greatest(slope / 30, 0), 1)) END AS wind_factor,
           CASE WHEN dz IS NOT NULL THEN least(greatest(exp(-dz / 2000), 0.05), 1.5) END AS humidity_factor,
           CASE WHEN dz + slope IS NOT NULL THEN
               greatest(1 + 0.15 * dz / 500, 1) * (1 + 0.3 * least(greatest(slope / 45, 0), 1))
               * if(u10 + v10 IS NULL, 1, 1 + 0.5 * (1 - least(apart, 360 - apart) / 180)) END AS rain_factor
    FROM placed
), converted AS (
    SELECT *,
           t2 - if(avg(t2) OVER run > 200, 273.15e0, 0) AS uncorrected_c,
           t - if(avg(t) OVER run > 200, 273.15e0, 0) AS temperature_850hpa_c,
           msl / if(avg(msl) OVER run > 50000, 100, 1) AS pressure_msl_hpa,
           q * humidity_factor * if(avg(q * humidity_factor) OVER run < 1, 1000, 1) AS specific_humidity_gkg
    FROM factors
    WINDOW run AS (PARTITION BY region_id, h3_res, model, init_time)
), steps AS (
    SELECT *, count(t - t2) OVER step AS cells, avg(temperature_850hpa_c - uncorrected_c) OVER step AS mean_diff_c
    FROM converted
    WINDOW step AS (PARTITION BY region_id, h3_res, model, init_time, step)
)
SELECT *, mean_diff_c IS NULL OR z_ref = 1500 AS is_default,
       if(is_default, -0.0065, least(greatest(mean_diff_c / (1500 - z_ref), -0.0098), 0.005)) AS lapse_rate,
       uncorrected_c + dz * lapse_rate AS temperature_2m_c,
       u10 * wind_factor AS wind_u_10m_ms, v10 * wind_factor AS wind_v_10m_ms,
       apcp * 1000 * rain_factor AS precipitation_mm_6hr
FROM steps
