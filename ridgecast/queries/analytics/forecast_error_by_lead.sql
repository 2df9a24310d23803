-- uses: measure_readings
WITH timed AS (SELECT *, epoch(valid_time - (run_date + to_hours(run_hour))) AS lead_s FROM measure_readings)
SELECT model, h3_res, floor(forecast.lead_s / 3600)::INT AS lead_hours, measure, count(*) AS pairs,
       avg(forecast.reading::DOUBLE - analysis.reading) AS bias,
       avg(abs(forecast.reading::DOUBLE - analysis.reading)) AS mae,
       sqrt(avg((forecast.reading::DOUBLE - analysis.reading) ** 2)) AS rmse
FROM timed AS forecast JOIN timed AS analysis USING (model, h3_res, h3_index, valid_time, measure)
WHERE forecast.lead_s > 0 AND analysis.lead_s = 0
  AND measure IN ('temperature_2m_c', 'wind_speed_10m_ms', 'pressure_msl_hpa', 'geopotential_500hpa_m')
GROUP BY ALL
