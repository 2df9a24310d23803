-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT model, init_time, step, h3_index, humidity_factor AS factor, specific_humidity_gkg FROM corrected
