-- What describing a stored archive must find, apart from its file counts and sizes.
SELECT model, run_date, run_hour, h3_res,
       format('weather/model={}/date={}/hour={}/h3_res={}', model, run_date, run_hour, h3_res) AS folder,
       count(*) AS n_rows, count(DISTINCT h3_index) AS cells, min(h3_index) AS min_index, max(h3_index) AS max_index,
       min(valid_time) AS first_time, max(valid_time) AS last_time
FROM published_forecast
GROUP BY ALL
