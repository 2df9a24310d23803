-- uses: landed_nodes as job_grid, standard_targets as job_targets, regridded
SELECT * EXCLUDE (region_id, h3_res) FROM regridded
