-- uses: known_terrain
WITH parents AS (
    SELECT h3_res - 1 AS parent_res, (h3_index - (1::BIGINT << 52)) | (7::BIGINT << (45 - 3 * h3_res)) AS parent,
           count(*) AS children, avg(COLUMNS(* EXCLUDE (h3_index, h3_res))),
           sum(sin(radians(aspect))) AS east, sum(cos(radians(aspect))) AS north
    FROM known_terrain
    GROUP BY parent_res, parent
)
SELECT parent_res AS h3_res, parent AS h3_index, children, elev, slope, aspect, tri, tpi,
       CASE WHEN sqrt(east ** 2 + north ** 2) >= 1e-6 THEN (degrees(atan2(east, north)) + 360) % 360 END
           AS aspect_circular
FROM parents
