-- uses: axis_normalise
-- The grid rows of the files in job_files (object_key, model, init_time).
WITH kept AS (
    SELECT model, init_time, step, lat, lon, var_name, node_value
    FROM axis_normalise JOIN job_files USING (object_key) JOIN forecast_models USING (model)
    WHERE init_time IS NOT NULL AND step BETWEEN 0 AND 20
      AND NOT coalesce(list_contains(skip_vars, var_name), false)
      AND (var_name IN ('t2', 'u10', 'v10', 'apcp', 'msl') AND level_hpa IS NULL
           OR var_name = 'q' AND level_hpa = 1000
           OR var_name IN ('t', 'u', 'v') AND level_hpa = 850
           OR var_name IN ('w', 'z') AND level_hpa = 500)
)
SELECT * FROM kept
PIVOT (max(node_value) FOR var_name IN ('t2', 'u10', 'v10', 'apcp', 'msl', 'q', 't', 'u', 'v', 'w', 'z'))
