-- The published rows, keys first, with NaN as null.
SELECT model, run_date, run_hour, h3_res, h3_index, valid_time,
       if(isfinite(COLUMNS(* EXCLUDE (model, run_date, run_hour, h3_res, h3_index, valid_time))),
          COLUMNS(* EXCLUDE (model, run_date, run_hour, h3_res, h3_index, valid_time)), NULL)
FROM published_forecast
