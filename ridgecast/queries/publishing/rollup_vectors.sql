-- uses: every_stored_level as finest_level, rolled_up
SELECT model, run_date, run_hour, h3_res, h3_index, valid_time, COLUMNS('^(temp_diff|wind|moisture)_')
FROM rolled_up WHERE depth = 1
