-- uses: finest_stored_level as finest_level, rolled_up
SELECT * EXCLUDE (depth, children, region_id) FROM rolled_up WHERE h3_res > 0
UNION ALL
SELECT * FROM archive_rows WHERE h3_res = 0
