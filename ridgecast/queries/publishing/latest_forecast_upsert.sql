-- uses: archive_rows
SELECT model, h3_res, h3_index, valid_time, run_date + to_hours(run_hour) AS init_time,
       * EXCLUDE (model, run_date, run_hour, h3_res, h3_index, valid_time)
FROM archive_rows
QUALIFY row_number() OVER (PARTITION BY model, h3_res, h3_index, valid_time ORDER BY init_time DESC) = 1
