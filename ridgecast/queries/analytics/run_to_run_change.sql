-- uses: archive_rows
WITH changes AS (
    SELECT model, run_date, run_hour, h3_res, h3_index, valid_time,
           lag(run_date + to_hours(run_hour)) OVER runs AS previous_init_time,
           temperature_2m_c::DOUBLE - lag(temperature_2m_c) OVER runs AS temp_change_c,
           wind_speed_10m_ms::DOUBLE - lag(wind_speed_10m_ms) OVER runs AS wind_change_ms,
           precipitation_mm_6hr::DOUBLE - lag(precipitation_mm_6hr) OVER runs AS rain_change_mm,
           wind_direction_10m_deg::DOUBLE - lag(wind_direction_10m_deg) OVER runs AS turn
    FROM archive_rows
    WINDOW runs AS (PARTITION BY model, h3_res, h3_index, valid_time ORDER BY run_date, run_hour)
)
SELECT * EXCLUDE (turn), turn - 360 * floor((turn + 180) / 360) AS veer_deg
FROM changes WHERE previous_init_time IS NOT NULL
