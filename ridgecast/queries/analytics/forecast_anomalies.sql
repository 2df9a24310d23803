-- uses: archive_rows
WITH timed AS (
    SELECT *, run_date + to_hours(run_hour) AS run_time, max(run_time) OVER (PARTITION BY model) AS latest,
           row_number() OVER (PARTITION BY model, h3_res, h3_index, valid_time ORDER BY run_time DESC) AS age
    FROM archive_rows
), readings AS (
    FROM timed UNPIVOT INCLUDE NULLS (forecast_value FOR measure IN (
        temperature_2m_c, wind_speed_10m_ms, precipitation_mm_6hr, pressure_msl_hpa, geopotential_500hpa_m
    ))
)
SELECT run.model, run.latest AS init_time, run.h3_res, run.h3_index, run.valid_time, run.measure, run.forecast_value,
       count(past.forecast_value) AS samples, avg(past.forecast_value) AS normal,
       stddev_samp(past.forecast_value) AS spread, any_value(run.forecast_value) - avg(past.forecast_value) AS anomaly
FROM (FROM readings WHERE run_time = latest) AS run
LEFT JOIN (FROM readings WHERE valid_time < latest AND age = 1) AS past
  ON (run.model, run.h3_res, run.h3_index, run.measure) = (past.model, past.h3_res, past.h3_index, past.measure)
 AND hour(run.valid_time) = hour(past.valid_time)
GROUP BY ALL
