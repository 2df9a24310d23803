-- uses: landed_nodes as job_grid, region_targets as job_targets, rounded_rows as finest_level, rolled_up
SELECT * EXCLUDE (depth, children) FROM rolled_up
