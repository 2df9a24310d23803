-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT model, init_time, step, h3_index, rain_factor AS factor, precipitation_mm_6hr FROM corrected
