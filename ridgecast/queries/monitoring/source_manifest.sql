-- uses: source_files
SELECT model, init_time, max(object_key) AS object_key, count(DISTINCT object_key) AS files,
       last(modified ORDER BY object_key, modified) AS modified,
       last(size_bytes ORDER BY object_key, modified) AS size_bytes, min(modified) AS first_seen
FROM source_files
GROUP BY model, init_time
