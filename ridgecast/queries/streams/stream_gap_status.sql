-- uses: source_manifest, output_manifest
SELECT model, init_time, object_key, len(list_intersect(coalesce(resolutions, []), [1, 2, 3, 4, 5]))::INT AS levels,
       CASE WHEN object_key IS NULL THEN 'orphan' WHEN is_complete THEN 'complete'
            WHEN list_contains(resolutions, 5) THEN 'partial' ELSE 'missing' END AS status
FROM source_manifest FULL JOIN output_manifest USING (model, init_time)
