-- Every terrain field of job_pixels, by joining each pixel to its neighbours.
WITH pixels AS (
    SELECT *, min(iy) OVER raster AS south, max(iy) OVER raster AS north,
           min(ix) OVER raster AS west, max(ix) OVER raster AS east, 111320 / per_degree AS height
    FROM job_pixels WINDOW raster AS (PARTITION BY region_id)
), gradients AS (
    SELECT p.region_id, p.iy, p.ix, p.elev,
           (if(e.ix IS NULL, p.elev, e.elev) - if(w.ix IS NULL, p.elev, w.elev))
               / nullif(coalesce(e.ix, p.ix) - coalesce(w.ix, p.ix), 0)
               / (height * cos(radians((south + north) / 2 / p.per_degree))) AS gx,
           (if(n.iy IS NULL, p.elev, n.elev) - if(s.iy IS NULL, p.elev, s.elev))
               / nullif(coalesce(n.iy, p.iy) - coalesce(s.iy, p.iy), 0) / height AS gy
    FROM pixels AS p
    LEFT JOIN job_pixels AS e ON e.region_id = p.region_id AND e.iy = p.iy AND e.ix = p.ix + 1
    LEFT JOIN job_pixels AS w ON w.region_id = p.region_id AND w.iy = p.iy AND w.ix = p.ix - 1
    LEFT JOIN job_pixels AS n ON n.region_id = p.region_id AND n.iy = p.iy + 1 AND n.ix = p.ix
    LEFT JOIN job_pixels AS s ON s.region_id = p.region_id AND s.iy = p.iy - 1 AND s.ix = p.ix
), positions AS (
    SELECT region_id, iy, ix, elev AS own, place // 5 - 2 AS up, place % 5 - 2 AS across,
           least(greatest(iy + up, south), north) AS y, least(greatest(ix + across, west), east) AS x,
           abs(up) <= 1 AND abs(across) <= 1 AS is_close
    FROM (SELECT *, unnest(range(25)) AS place FROM pixels)
), windows AS (
    SELECT p.region_id, p.iy, p.ix,
           if(count(elev) FILTER (is_close) = 9, sqrt(avg((elev - own) ** 2) FILTER (is_close)), NULL) AS tri,
           if(count(elev) = 25, avg(own - elev), NULL) AS tpi
    FROM positions AS p LEFT JOIN job_pixels AS o ON o.region_id = p.region_id AND o.iy = y AND o.ix = x
    GROUP BY ALL
)
SELECT *, degrees(atan(sqrt(gx ** 2 + gy ** 2))) AS slope, (degrees(atan2(gx + 0e0, gy + 0e0)) + 180) % 360 AS aspect
FROM gradients JOIN windows USING (region_id, iy, ix)
