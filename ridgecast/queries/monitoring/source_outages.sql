-- uses: source_manifest
SELECT model, lag(init_time) OVER (PARTITION BY model ORDER BY init_time) + INTERVAL 12 HOUR AS first_missing,
       init_time - INTERVAL 12 HOUR AS last_missing, date_diff('hour', first_missing, init_time) // 12 AS missed_runs
FROM source_manifest
WHERE hour(init_time) IN (0, 12)
QUALIFY missed_runs > 0
