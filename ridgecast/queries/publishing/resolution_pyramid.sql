-- uses: landed_nodes as job_grid, pyramid_targets as job_targets, job_output
SELECT * FROM job_output
