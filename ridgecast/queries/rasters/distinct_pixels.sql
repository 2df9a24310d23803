-- The region rasters without repeats and NaN.
SELECT DISTINCT region_id, iy, ix, if(isfinite(elev), elev, NULL)::DOUBLE AS elev, 64 AS per_degree FROM dem_pixels
