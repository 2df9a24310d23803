-- uses: data_files
WITH levels AS (SELECT model, init_time, h3_res, max(modified) AS modified FROM data_files GROUP BY ALL),
finest AS (SELECT model, init_time, last(modified ORDER BY h3_res) AS finest_modified FROM levels GROUP BY ALL)
SELECT * FROM levels JOIN finest USING (model, init_time)
WHERE h3_res > 0 AND modified < finest_modified
