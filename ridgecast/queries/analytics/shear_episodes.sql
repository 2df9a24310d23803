-- uses: archive_rows
WITH strong AS (
    SELECT *, lag(valid_time) OVER cell IS DISTINCT FROM valid_time - INTERVAL 6 HOUR AS opens
    FROM archive_rows WHERE wind_shear_magnitude_ms > 10
    WINDOW cell AS (PARTITION BY model, run_date, run_hour, h3_res, h3_index ORDER BY valid_time)
), started AS (
    SELECT *, max(valid_time) FILTER (opens) OVER cell AS start_time FROM strong
    WINDOW cell AS (PARTITION BY model, run_date, run_hour, h3_res, h3_index ORDER BY valid_time)
)
SELECT model, run_date, run_hour, h3_res, h3_index, start_time, max(valid_time) AS end_time, count(*) AS steps,
       max(wind_shear_magnitude_ms) AS peak_ms,
       first(valid_time ORDER BY wind_shear_magnitude_ms DESC, valid_time) AS peak_time
FROM started
GROUP BY ALL
