-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT model, init_time, step, h3_index, dz, uncorrected_c, temperature_2m_c FROM corrected
