-- uses: archive_rows
-- The resolution-5 rows inside each region's box.
SELECT region_id, lat, lon, archive_rows.*
FROM job_regions
JOIN hex_cells ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
JOIN archive_rows USING (h3_index)
WHERE archive_rows.h3_res = 5
