-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT DISTINCT model, init_time, step, z_ref, cells, mean_diff_c, lapse_rate, is_default FROM corrected
