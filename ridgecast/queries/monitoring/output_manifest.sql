-- uses: data_files
SELECT model, init_time, list(DISTINCT h3_res ORDER BY h3_res) AS resolutions,
       list_has_all(resolutions, [1, 2, 3, 4, 5]) AS is_complete,
       count(DISTINCT object_key) AS files, max(modified) AS last_modified
FROM data_files
GROUP BY model, init_time
