-- uses: latest_forecast_upsert
WITH places AS (
    SELECT region_id, radians((min_lat + max_lat) / 2) AS y, radians((min_lon + max_lon) / 2) AS x FROM job_regions
), distances AS (
    SELECT region_id, h3_index,
           2 * 6371 * asin(sqrt(least(1, sin((radians(lat) - y) / 2) ** 2
               + cos(y) * cos(radians(lat)) * sin((radians(lon) - x) / 2) ** 2))) AS distance_km
    FROM places JOIN hex_cells ON h3_res = 5 AND lat BETWEEN degrees(y) - 1 AND degrees(y) + 1
), nearest AS (
    SELECT region_id, min(h3_index) AS h3_index, arg_min(distance_km, h3_index) AS distance_km
    FROM (FROM distances WHERE distance_km <= 30
          QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY region_id) + 1e-6)
    GROUP BY region_id
)
SELECT region_id, model, valid_time, h3_index, distance_km, init_time,
       temperature_2m_c, wind_speed_10m_ms, precipitation_mm_6hr, pressure_msl_hpa
FROM nearest JOIN latest_forecast_upsert USING (h3_index)
WHERE h3_res = 5
