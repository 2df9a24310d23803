-- uses: source_files
-- Each run's greatest listed key among those that have been decoded.
SELECT model, init_time, max(object_key) AS object_key
FROM source_files SEMI JOIN source_chunks USING (object_key)
GROUP BY ALL
