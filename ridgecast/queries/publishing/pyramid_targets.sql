-- uses: terrain_join
-- The cells of resolutions 0 and 5, measured against the mean elevation of resolution 0.
SELECT 0::BIGINT AS region_id, h3_res, h3_index, lat, lon, elev, slope, aspect,
       (SELECT coalesce(avg(elev), 0) FROM terrain_join WHERE h3_res = 0) AS z_ref
FROM hex_cells JOIN terrain_join USING (h3_index, h3_res)
WHERE h3_res IN (0, 5)
