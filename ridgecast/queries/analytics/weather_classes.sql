-- uses: archive_rows
WITH bands AS (
    SELECT model, run_date, run_hour, h3_res, valid_time,
           CASE WHEN dt < -15 THEN 'highly_unstable' WHEN dt < -5 THEN 'conditionally_unstable'
                WHEN dt <= 0 THEN 'neutral' WHEN dt > 0 THEN 'inversion' END AS stability,
           CASE WHEN du < 5 THEN 'weak' WHEN du <= 10 THEN 'moderate' WHEN du > 10 THEN 'strong' END AS shear,
           CASE WHEN w < -0.5 THEN 'strong_ascent' WHEN w < 0 THEN 'weak_ascent'
                WHEN w <= 0.5 THEN 'weak_descent' WHEN w > 0.5 THEN 'subsidence' END AS vertical_motion,
           CASE WHEN dz < 0 THEN 'trough' WHEN dz = 0 THEN 'normal' WHEN dz > 0 THEN 'ridge' END AS pattern
    FROM (SELECT *, temp_diff_850hpa_2m_c AS dt, wind_shear_magnitude_ms AS du,
                 vertical_velocity_500hpa_pas AS w, geopotential_anomaly_500hpa_m AS dz FROM archive_rows)
)
SELECT model, run_date, run_hour, h3_res, valid_time, indicator, coalesce(label, 'unknown') AS band, count(*) AS cells
FROM bands UNPIVOT INCLUDE NULLS (label FOR indicator IN (stability, shear, vertical_motion, pattern))
GROUP BY ALL
