-- The cells that get precomputed terrain, in the pixels of the mosaic.
SELECT 0 AS region_id, *, lat * 50 AS y, lon * 50 AS x FROM hex_cells WHERE h3_res BETWEEN 1 AND 10
