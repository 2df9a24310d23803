-- uses: distinct_pixels as job_pixels, region_cell_positions as job_cells, sampled_terrain
SELECT * EXCLUDE (is_sea) FROM sampled_terrain
