-- uses: landed_nodes as job_grid, standard_targets as job_targets, downscaled
SELECT * EXCLUDE (region_id, h3_res) FROM downscaled
