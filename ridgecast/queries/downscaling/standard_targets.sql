-- uses: terrain_join
-- All resolution-5 cells as one job.
SELECT 0::BIGINT AS region_id, h3_res, h3_index, lat, lon, elev, slope, aspect, avg(elev) OVER () AS z_ref
FROM hex_cells JOIN terrain_join USING (h3_index, h3_res)
WHERE h3_res = 5
