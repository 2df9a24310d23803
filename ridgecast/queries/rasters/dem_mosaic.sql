WITH lines AS (
    SELECT *, unnest(generate_series(ceil(min_lat * 50)::INT, floor(max_lat * 50)::INT)) AS iy
    FROM dem_tiles WHERE len(posts) = ny * nx
), points AS (
    SELECT *, (max_lat * 50 - iy) * (ny - 1) / (max_lat * 50 - min_lat * 50) AS y,
           (ix - min_lon * 50) * (nx - 1) / (max_lon * 50 - min_lon * 50) AS x,
           least(floor(y), ny - 2)::INT AS i, least(floor(x), nx - 2)::INT AS j
    FROM (SELECT *, unnest(generate_series(ceil(min_lon * 50)::INT, floor(max_lon * 50)::INT)) AS ix FROM lines)
), blends AS (
    SELECT iy, ix, tile_id, provider,
           posts[i * nx + j + 1]::DOUBLE AS nw, posts[i * nx + j + 2]::DOUBLE AS ne,
           posts[i * nx + nx + j + 1]::DOUBLE AS sw, posts[i * nx + nx + j + 2]::DOUBLE AS se,
           nw + (x - j) * (ne - nw) AS northern, sw + (x - j) * (se - sw) AS southern,
           northern + (y - i) * (southern - northern) AS blend, if(isfinite(blend), blend, NULL) AS elev
    FROM points
)
SELECT iy::INT AS iy, ix::INT AS ix, elev, if(elev IS NULL, NULL, tile_id) AS tile_id
FROM blends
QUALIFY row_number() OVER (PARTITION BY iy, ix ORDER BY elev IS NULL, provider <> 'primary', blends.tile_id) = 1
