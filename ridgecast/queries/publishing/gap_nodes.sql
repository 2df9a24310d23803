-- uses: landed_nodes, detect_gaps
-- The landed rows of the runs that need recovering.
SELECT * FROM landed_nodes SEMI JOIN detect_gaps USING (model, init_time)
