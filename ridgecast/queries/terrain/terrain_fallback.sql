-- uses: bbox_cells, terrain_join, terrain_coverage, raster_sample
SELECT region_id, h3_index, h3_res, terrain_source, elev, slope, aspect, tri, tpi
FROM bbox_cells JOIN terrain_coverage USING (region_id, h3_res) JOIN terrain_join USING (h3_index, h3_res)
WHERE terrain_source = 'cells'
UNION ALL
SELECT region_id, h3_index, h3_res, terrain_source, elev, slope, aspect, tri, tpi
FROM raster_sample JOIN terrain_coverage USING (region_id, h3_res)
WHERE terrain_source = 'raster'
