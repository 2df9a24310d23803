-- uses: listed_resolutions, bbox_cells, terrain_join, terrain_coverage, distinct_pixels
WITH firsts AS (
    SELECT region_id, h3_res, terrain_source
    FROM listed_resolutions JOIN terrain_coverage USING (region_id, h3_res) WHERE place = 1
), heights AS (
    SELECT region_id, 'cells' AS terrain_source, elev
    FROM firsts JOIN bbox_cells USING (region_id, h3_res) JOIN terrain_join USING (h3_index)
    UNION ALL
    SELECT region_id, 'raster', elev FROM distinct_pixels
)
SELECT region_id, h3_res, terrain_source, count(elev) AS samples, avg(elev) AS z_ref
FROM firsts LEFT JOIN heights USING (region_id, terrain_source)
GROUP BY ALL
