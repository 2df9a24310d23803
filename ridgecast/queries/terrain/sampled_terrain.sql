-- uses: pixel_terrain
-- The terrain of job_pixels at the cells of job_cells, whose y and x count pixels.
WITH corners AS (
    SELECT region_id, h3_index, h3_res, floor(y) + north AS iy, floor(x) + east AS ix,
           (1 - abs(y - iy)) * (1 - abs(x - ix)) AS weight
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS north, unnest([0, 1, 0, 1]) AS east FROM job_cells)
)
SELECT region_id, h3_index, h3_res,
       if(count(elev) = 4, sum(weight * elev), NULL) AS elev,
       if(count(slope) = 4, sum(weight * slope), NULL) AS slope,
       if(count(aspect) = 4, sum(weight * aspect), NULL) AS aspect,
       if(count(tri) = 4, sum(weight * tri), NULL) AS tri,
       if(count(tpi) = 4, sum(weight * tpi), NULL) AS tpi,
       count(*) FILTER (elev = 0) = 4 AS is_sea
FROM corners LEFT JOIN pixel_terrain USING (region_id, iy, ix)
GROUP BY region_id, h3_index, h3_res
