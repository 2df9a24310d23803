-- uses: landed_nodes
SELECT model, init_time, step, count(*) AS nodes, count(*) - count(t2) AS missing_t2, avg(t2) AS mean_t2
FROM landed_nodes
GROUP BY ALL
