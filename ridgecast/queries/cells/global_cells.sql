-- Grows the ids level by level; a pentagon has no child 1.
WITH RECURSIVE ids AS (
    SELECT 0 AS h3_res, base::INT AS base_cell, (1::BIGINT << 59) + ((base + 1) << 45) - 1 AS id,
           base IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117) AS is_pentagon
    FROM range(122) AS bases(base)
    UNION ALL
    SELECT h3_res + 1, base_cell, id + (1::BIGINT << 52) - ((7 - digit) << (42 - 3 * h3_res)),
           is_pentagon AND digit = 0
    FROM (SELECT *, unnest(range(7)) AS digit FROM ids WHERE h3_res < 5)
    WHERE NOT (is_pentagon AND digit = 1)
)
SELECT ids.h3_res, base_cell, count(*) AS cells, min(id) AS min_index, max(id) AS max_index,
       sum(id)::DECIMAL(38, 0) AS index_sum, count(h3_index) AS listed
FROM ids LEFT JOIN hex_cells ON h3_index = id
GROUP BY ALL
