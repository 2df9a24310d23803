-- One row per node and variable of job_grid, null where the model skips the variable.
SELECT model, init_time, step, lat, lon, var_name,
       if(coalesce(list_contains(skip_vars, var_name), false), NULL, reading::DOUBLE) AS reading
FROM (FROM job_grid UNPIVOT INCLUDE NULLS (reading FOR var_name IN (t2, u10, v10, apcp, msl, q, t, u, v, w, z)))
LEFT JOIN forecast_models USING (model)
