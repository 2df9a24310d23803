-- uses: latest_forecast_upsert
SELECT model, h3_res, h3_index,
       if(wind_speed_10m_ms = 0, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
           [1 + round((wind_direction_10m_deg::DOUBLE % 360 + 360) % 360 / 45)::INT]) AS sector,
       count(*) AS times, count(*) / sum(count(*)) OVER (PARTITION BY model, h3_res, h3_index) AS share,
       avg(wind_speed_10m_ms) AS mean_speed_ms
FROM latest_forecast_upsert
WHERE wind_speed_10m_ms IS NOT NULL AND wind_direction_10m_deg IS NOT NULL
GROUP BY model, h3_res, h3_index, sector
