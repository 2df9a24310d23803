-- uses: detect_gaps as job_files, file_nodes as job_grid, standard_targets as job_targets, job_output
SELECT * FROM job_output
