-- uses: source_files
SELECT model, count(DISTINCT object_key) AS new_files, max(object_key) AS last_key,
       arg_max(init_time, object_key) AS last_init_time, max(modified) AS last_modified
FROM source_files
GROUP BY model
