-- uses: dem_mosaic
-- The whole mosaic as one raster.
SELECT 0 AS region_id, iy, ix, elev, 50 AS per_degree FROM dem_mosaic
