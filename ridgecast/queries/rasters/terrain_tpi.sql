-- uses: distinct_pixels as job_pixels, pixel_terrain
SELECT region_id, iy, ix, tpi FROM pixel_terrain
