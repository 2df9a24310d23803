-- uses: region_mosaics as job_pixels, pixel_terrain
SELECT region_id, iy, ix, elev, slope, aspect, tri, tpi FROM pixel_terrain
