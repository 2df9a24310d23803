-- uses: archive_rows
-- All published rows as the start of a roll-up.
SELECT 0 AS region_id, * FROM archive_rows
