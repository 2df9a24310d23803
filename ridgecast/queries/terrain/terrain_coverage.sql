-- uses: listed_resolutions, bbox_cells, terrain_join
SELECT region_id, h3_res, count(h3_index) AS cells, count(*) FILTER (matched) AS matched,
       count(h3_index) FILTER (matched IS NOT true) AS filled,
       min(elev) AS min_elev, max(elev) AS max_elev, max(slope) AS max_slope,
       if(force_raster OR h3_res > 10 OR count(*) FILTER (matched) = 0, 'raster', 'cells') AS terrain_source
FROM listed_resolutions
LEFT JOIN bbox_cells USING (region_id, h3_res) LEFT JOIN terrain_join USING (h3_index, h3_res)
GROUP BY region_id, h3_res, force_raster
