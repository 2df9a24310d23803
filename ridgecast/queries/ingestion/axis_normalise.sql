-- Every entry of the sound chunks at its node.
WITH entries AS (
    SELECT *, unnest(node_values) AS entry, unnest(range(ny * nx)) AS place
    FROM source_chunks WHERE len(node_values) = ny * nx
), placed AS (
    SELECT *, lat0 + (place // nx) * dlat AS lat, ((lon0 + (place % nx) * dlon) % 360 + 360) % 360 AS lon
    FROM entries
)
SELECT object_key, lower(var_name) AS var_name, level_hpa, coalesce(step, 0) AS step,
       ((lat + 90) * 4)::INT AS iy, (lon * 4)::INT AS ix, lat, lon,
       max(entry) FILTER (isfinite(entry)) AS node_value
FROM placed
GROUP BY ALL
