-- uses: landed_nodes
-- The default box, grown by two degrees.
SELECT * FROM landed_nodes
WHERE step BETWEEN 0 AND 20 AND lat BETWEEN 37.75 AND 62 AND (lon >= 328 OR lon = 0)
