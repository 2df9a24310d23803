WITH parallels AS (
    SELECT *, lat - lag(lat) OVER (PARTITION BY model, init_time ORDER BY lat) AS gap
    FROM (SELECT DISTINCT model, init_time, lat FROM forecast_grid)
), meridians AS (
    SELECT *, lon - coalesce(lag(lon) OVER (run ORDER BY lon), max(lon) OVER run - 360) AS gap
    FROM (SELECT DISTINCT model, init_time, lon FROM forecast_grid) WINDOW run AS (PARTITION BY model, init_time)
), northward AS (
    SELECT model, init_time, min(lat) AS lat0, coalesce(min(gap), 1) AS dlat, count(*) AS ny FROM parallels GROUP BY ALL
), eastward AS (
    SELECT model, init_time, first(lon ORDER BY gap DESC, lon) AS lon0, if(count(*) > 1, min(gap), 1) AS dlon,
           count(*) AS nx, count(*) > 1 AND min(gap) = max(gap) AS is_periodic
    FROM meridians GROUP BY ALL
)
SELECT model, init_time, lat0, lon0, dlat, dlon, ny, nx, is_periodic
FROM northward JOIN eastward USING (model, init_time)
