-- uses: bbox_cells
-- Each region's cells in the pixels of its raster.
SELECT *, lat * 64 AS y, lon * 64 AS x FROM bbox_cells
