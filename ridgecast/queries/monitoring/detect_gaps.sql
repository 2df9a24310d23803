-- uses: source_manifest, output_manifest
WITH unfinished AS (
    SELECT model, init_time, object_key,
           [res FOR res IN [1, 2, 3, 4, 5] IF NOT list_contains(coalesce(resolutions, []), res)] AS missing_resolutions
    FROM source_manifest LEFT JOIN output_manifest USING (model, init_time)
    WHERE init_time::DATE BETWEEN DATE '2026-04-13' AND DATE '2026-04-20' AND is_complete IS NOT true
)
SELECT model, init_time, object_key, if(list_contains(missing_resolutions, 5), 'missing', 'partial') AS status,
       missing_resolutions
FROM unfinished
