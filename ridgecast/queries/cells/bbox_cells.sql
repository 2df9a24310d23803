-- uses: listed_resolutions
SELECT region_id, h3_index, h3_res, lat, lon
FROM listed_resolutions JOIN hex_cells USING (h3_res)
WHERE max_lat - min_lat >= 170 AND max_lon - min_lon >= 350
   OR lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
