-- uses: rounded_rows as finest_level, rolled_up
-- Everything that one job publishes for job_grid on job_targets.
SELECT * EXCLUDE (depth, children, region_id) FROM rolled_up
