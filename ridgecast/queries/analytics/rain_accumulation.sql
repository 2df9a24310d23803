-- uses: archive_rows
WITH rain AS (
    SELECT model, run_date, run_hour, h3_res, h3_index, valid_time, (precipitation_mm_6hr * 1e2)::BIGINT AS amount
    FROM archive_rows WHERE precipitation_mm_6hr IS NOT NULL
), pairs AS (
    SELECT now.* EXCLUDE (amount), past.amount,
           epoch(now.valid_time - past.valid_time) / 3600 IN (0, 6, 12, 18) AS recent
    FROM rain AS now JOIN rain AS past USING (model, run_date, run_hour, h3_res, h3_index)
    WHERE past.valid_time <= now.valid_time
)
SELECT * EXCLUDE (amount, recent),
       if(count(*) FILTER (recent) = 4, sum(amount) FILTER (recent) / 100, NULL) AS rain_24h_mm,
       sum(amount) / 100 AS total_mm
FROM pairs
GROUP BY ALL
