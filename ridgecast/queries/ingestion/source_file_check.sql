-- Each file's run, status and chunk counts.
WITH files AS (
    SELECT object_key, count(*) AS chunks,
           count(*) FILTER (len(node_values) IS DISTINCT FROM ny * nx) AS broken_chunks
    FROM (SELECT DISTINCT * FROM source_chunks)
    GROUP BY object_key
), with_run AS (
    SELECT files.*, model,
           try_strptime(regexp_extract(split_part(object_key, '/', -1), '[0-9]{10}'), '%Y%m%d%H') AS init_time
    FROM files LEFT JOIN forecast_models ON code = regexp_extract(object_key, '^([^/]*)/', 1)
)
SELECT object_key, model, init_time,
       CASE WHEN model IS NULL THEN 'unknown_model'
            WHEN init_time IS NULL THEN 'bad_time'
            WHEN object_key < max(object_key) OVER (PARTITION BY model, init_time) THEN 'superseded'
            ELSE 'accepted' END AS status,
       chunks, broken_chunks
FROM with_run
