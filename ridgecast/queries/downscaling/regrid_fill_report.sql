-- uses: landed_nodes as job_grid, standard_targets as job_targets, blended_readings
SELECT model, init_time, var_name, count(*) FILTER (corners = 4) AS blended,
       count(reading) FILTER (corners < 4) AS nearest_filled, count(*) FILTER (reading IS NULL) AS missing
FROM blended_readings
GROUP BY ALL
