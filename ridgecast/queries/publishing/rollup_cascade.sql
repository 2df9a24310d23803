-- uses: finest_stored_level as finest_level, rolled_up
SELECT * EXCLUDE (depth, children, region_id) FROM rolled_up WHERE depth > 0
