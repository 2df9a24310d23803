-- uses: landed_nodes
-- Each run's extent, and each variable's gaps and range.
WITH arrived AS (SELECT model, init_time, count(*) AS arrived FROM forecast_grid GROUP BY ALL)
SELECT model, init_time, var_name, count(*) AS n_rows, max(arrived) - count(*) AS repeats,
       count(DISTINCT step) AS steps, count(DISTINCT (lat, lon)) AS nodes,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       count(*) - count(reading) AS missing,
       min(reading)::DOUBLE AS min_value, max(reading)::DOUBLE AS max_value, avg(reading) AS mean_value,
       coalesce(bool_or(list_contains(skip_vars, var_name)), false) AS is_skipped
FROM (FROM landed_nodes UNPIVOT INCLUDE NULLS (reading FOR var_name IN (t2, u10, v10, apcp, msl, q, t, u, v, w, z)))
JOIN arrived USING (model, init_time) LEFT JOIN forecast_models USING (model)
GROUP BY model, init_time, var_name
