-- uses: landed_nodes as job_grid, trusted_readings
-- Floods each area from every node that could be its first: one with no wet neighbour before it.
WITH RECURSIVE wet AS (
    SELECT model, init_time, step, lat, lon, reading * 1000 AS mm,
           row_number() OVER (ORDER BY model, init_time, step, lat, lon) AS node
    FROM trusted_readings WHERE var_name = 'apcp' AND reading * 1000 >= 1
), links AS (
    SELECT here.node, there.node AS neighbour
    FROM (SELECT model, init_time, step, node, lat + unnest([0.25, -0.25, 0, 0]) AS lat,
                 (lon + 360 + unnest([0, 0, 0.25, -0.25])) % 360 AS lon FROM wet) AS here
    JOIN wet AS there USING (model, init_time, step, lat, lon)
), flooded AS (
    SELECT node, node AS origin FROM wet WHERE node NOT IN (SELECT node FROM links WHERE neighbour < node)
    UNION
    SELECT neighbour, origin FROM flooded JOIN links USING (node) WHERE neighbour > origin
)
SELECT model, init_time, step, arg_min(lat, node) AS lat, arg_min(lon, node) AS lon,
       count(*) AS nodes, avg(mm) AS mean_mm, max(mm) AS max_mm
FROM wet JOIN (SELECT node, min(origin) AS area FROM flooded GROUP BY node) USING (node)
GROUP BY model, init_time, step, area
