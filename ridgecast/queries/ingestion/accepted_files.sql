-- uses: source_file_check
-- The one file of each run.
SELECT * FROM source_file_check WHERE status = 'accepted'
