-- uses: archive_rows, landed_nodes as job_grid, standard_targets as job_targets, rounded_rows
SELECT * FROM archive_rows ANTI JOIN rounded_rows USING (model, run_date, run_hour, h3_res)
UNION ALL BY NAME
SELECT * EXCLUDE (region_id) FROM rounded_rows
