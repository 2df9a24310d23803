-- uses: listed_resolutions, terrain_fallback, reference_elevation
-- Each region's cells at its finest resolution and at 0.
SELECT cells.region_id, cells.h3_res, h3_index, lat, lon, elev, slope, aspect, z_ref
FROM terrain_fallback AS cells JOIN hex_cells USING (h3_index) JOIN reference_elevation USING (region_id)
JOIN (SELECT region_id, max(h3_res) AS finest FROM listed_resolutions GROUP BY ALL) USING (region_id)
WHERE cells.h3_res IN (0, finest)
