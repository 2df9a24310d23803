-- uses: region_mosaics
SELECT region_id, iy, ix, elev FROM region_mosaics
