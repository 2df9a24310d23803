-- uses: accepted_files as job_files, file_nodes
-- The grid rows of the accepted files.
SELECT * FROM file_nodes
