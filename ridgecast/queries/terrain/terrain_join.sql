-- uses: known_terrain, terrain_rollup
WITH terrain AS (
    SELECT * EXCLUDE (h3_res) FROM known_terrain
    UNION ALL
    SELECT h3_index, elev, slope, aspect, tri, tpi FROM terrain_rollup WHERE h3_res = 0
)
SELECT h3_index, h3_res, coalesce(COLUMNS('^(elev|slope|aspect|tri|tpi)$'), 0), terrain.elev IS NOT NULL AS matched
FROM hex_cells LEFT JOIN terrain USING (h3_index)
WHERE h3_res <= 10
