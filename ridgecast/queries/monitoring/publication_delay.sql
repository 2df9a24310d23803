-- uses: source_manifest, data_files
WITH delays AS (
    SELECT model, epoch(first_seen - init_time) AS arrival, epoch(published - first_seen) AS publish
    FROM source_manifest
    LEFT JOIN (SELECT model, init_time, min(modified) AS published FROM data_files WHERE h3_res = 5 GROUP BY ALL)
    USING (model, init_time)
)
SELECT model, count(*) AS runs, count(publish) AS published_runs,
       median(arrival) AS median_arrival_s, max(arrival) AS max_arrival_s,
       median(publish) AS median_publish_s, max(publish) AS max_publish_s
FROM delays
GROUP BY model
