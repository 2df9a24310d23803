-- uses: landed_nodes as job_grid, standard_targets as job_targets, corrected
SELECT model, init_time, step, h3_index, wind_factor AS factor, wind_u_10m_ms, wind_v_10m_ms FROM corrected
