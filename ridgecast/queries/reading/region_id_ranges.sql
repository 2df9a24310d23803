-- uses: bbox_cells
-- An id is followed by the one whose last digit below 6 is one more, with zeros behind it.
WITH spelled AS (
    SELECT *, (h3_index >> 45) & 127 AS base, [(h3_index >> (45 - 3 * n)) & 7 FOR n IN range(1, h3_res + 1)] AS digits,
           coalesce(list_max([n FOR n IN range(1, h3_res + 1) IF digits[n] < 6]), 0) AS place
    FROM bbox_cells
), followed AS (
    SELECT *, base IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117) AND list_sum(digits[:place]) = 0 AS skips_one,
           (((h3_index >> (45 - 3 * place)) + if(skips_one, 2, 1)) << (45 - 3 * place))
               + (1::BIGINT << (45 - 3 * h3_res)) - 1 AS successor
    FROM spelled
), marked AS (
    SELECT *, h3_index IS DISTINCT FROM lag(successor) OVER (PARTITION BY region_id, h3_res ORDER BY h3_index) AS starts
    FROM followed
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY region_id, h3_res ORDER BY h3_index) AS stretch FROM marked
), ranges AS (
    SELECT region_id, h3_res, min(h3_index) AS first_index, max(h3_index) AS last_index, count(*) AS cells
    FROM numbered GROUP BY region_id, h3_res, stretch
)
SELECT *, (SELECT count(*) FROM published_forecast AS stored
           WHERE stored.h3_res = ranges.h3_res AND h3_index BETWEEN first_index AND last_index) AS forecast_rows,
       (SELECT count(*) FROM cell_terrain AS stored
        WHERE stored.h3_res = ranges.h3_res AND h3_index BETWEEN first_index AND last_index) AS terrain_rows
FROM ranges
