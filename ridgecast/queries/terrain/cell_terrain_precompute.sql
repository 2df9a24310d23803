-- uses: world_pixels as job_pixels, world_cell_positions as job_cells, sampled_terrain
SELECT h3_index, h3_res, COLUMNS('^(elev|slope|aspect|tri|tpi)$')::FLOAT
FROM sampled_terrain WHERE elev IS NOT NULL AND NOT is_sea
