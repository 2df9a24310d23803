-- uses: distinct_pixels
-- Each round holds the pixels that have just got a value and the voids that are still open.
WITH RECURSIVE rounds AS (
    SELECT region_id, iy, ix, elev, 0 AS fill_round FROM distinct_pixels
    UNION ALL
    SELECT void.region_id, void.iy, void.ix, avg(rim.elev), void.fill_round + 1
    FROM (SELECT *, unnest([1, -1, 0, 0]) AS up, unnest([0, 0, 1, -1]) AS across FROM rounds WHERE elev IS NULL) AS void
    LEFT JOIN rounds AS rim ON rim.region_id = void.region_id AND rim.iy = void.iy + up AND rim.ix = void.ix + across
    WHERE EXISTS (FROM rounds WHERE elev IS NOT NULL)
    GROUP BY void.region_id, void.iy, void.ix, void.fill_round
)
SELECT region_id, iy, ix, valued.elev, fill_round
FROM distinct_pixels LEFT JOIN (FROM rounds WHERE elev IS NOT NULL) AS valued USING (region_id, iy, ix)
