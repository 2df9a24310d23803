-- uses: distinct_pixels as job_pixels, pixel_terrain
SELECT region_id, max(iy)::BIGINT - min(iy) + 1 AS ny, max(ix)::BIGINT - min(ix) + 1 AS nx, count(*) AS pixels,
       count(*) - count(elev) AS voids, ny * nx - pixels AS absent,
       min(elev) AS min_elev, max(elev) AS max_elev, avg(elev) AS mean_elev, max(slope) AS max_slope
FROM pixel_terrain
GROUP BY region_id
