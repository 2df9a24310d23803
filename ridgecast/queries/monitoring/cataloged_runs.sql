-- uses: source_manifest, partition_sizes
-- The source runs of the last 90 days whose resolution-5 output is readable.
SELECT model, init_time, model || strftime(init_time, '-%Y-%m-%d-%Hz') AS id, compressed_bytes AS size_bytes
FROM source_manifest JOIN partition_sizes USING (model, init_time)
WHERE h3_res = 5 AND compressed_bytes IS NOT NULL
  AND init_time::DATE BETWEEN DATE '2026-04-20' - 90 AND DATE '2026-04-20'
