-- uses: trusted_readings
-- Each variable at each cell of job_targets, and how many of the four corners had it.
WITH quads AS (
    SELECT *, least(floor(lat * 4), 359) AS iy, floor(lon * 4) AS ix, lat * 4 - iy AS a, lon * 4 - ix AS b
    FROM job_targets
), corners AS (
    SELECT region_id, h3_res, h3_index, north, east,
           (iy + north) / 4 AS lat, (ix + east + 1440) % 1440 / 4 AS lon,
           if(north = 1, a, 1 - a) * if(east = 1, b, 1 - b) AS weight,
           (north = 1) = (a > 0.5) AND (east = 1) = (b > 0.5) AS is_nearest
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS north, unnest([0, 1, 0, 1]) AS east FROM quads)
)
SELECT region_id, h3_res, model, init_time, step, h3_index, var_name, count(reading) AS corners,
       if(count(reading) = 4, sum(weight * reading ORDER BY north, east), max(reading) FILTER (is_nearest)) AS reading
FROM corners JOIN trusted_readings USING (lat, lon)
WHERE step BETWEEN 0 AND 20
GROUP BY ALL
