-- uses: archive_rows
-- One row per published value that is not missing.
UNPIVOT archive_rows ON COLUMNS(* EXCLUDE (model, run_date, run_hour, h3_res, h3_index, valid_time))
INTO NAME measure VALUE reading
