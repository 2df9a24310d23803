-- The landed grid without repeats and NaN.
SELECT DISTINCT model, init_time, step, lat, lon,
       if(isfinite(COLUMNS(* EXCLUDE (model, init_time, step, lat, lon))),
          COLUMNS(* EXCLUDE (model, init_time, step, lat, lon)), NULL)
FROM forecast_grid
