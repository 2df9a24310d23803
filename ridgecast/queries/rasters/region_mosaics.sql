-- uses: dem_lattice, dem_mosaic
-- The mosaic's points inside each region's grown box.
SELECT region_id, iy, ix, elev, 50 AS per_degree
FROM dem_lattice JOIN dem_mosaic
  ON iy / 50 BETWEEN south - 1e-9 AND north + 1e-9 AND ix / 50 BETWEEN west - 1e-9 AND east + 1e-9
