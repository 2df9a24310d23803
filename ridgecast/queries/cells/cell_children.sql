WITH candidates AS (
    SELECT h3_index AS cell, pair // 7 AS sixth, pair % 7 AS seventh,
           ((h3_index >> 45) & 127) IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)
               AND ((h3_index >> 30) & 32767) = 0 AS is_pentagon
    FROM (SELECT h3_index, unnest(range(49)) AS pair FROM hex_cells WHERE h3_res = 5)
)
SELECT cell AS ancestor_index, cell + (2::BIGINT << 52) - ((7 - sixth) << 27) - ((7 - seventh) << 24) AS h3_index
FROM candidates
WHERE NOT (is_pentagon AND (sixth = 1 OR sixth = 0 AND seventh = 1))
