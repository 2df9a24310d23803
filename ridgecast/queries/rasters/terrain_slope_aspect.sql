-- uses: distinct_pixels as job_pixels, pixel_terrain
SELECT region_id, iy, ix, gx, gy, slope, aspect FROM pixel_terrain
