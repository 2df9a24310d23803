-- uses: cataloged_runs
WITH folders AS (
    SELECT id, res,
           format('lake/v1/weather/model={}/date={}/hour={}/h3_res={}/', model, init_time::DATE, hour(init_time), res)
               AS path
    FROM (SELECT *, unnest(range(1, 6)) AS res FROM cataloged_runs)
)
SELECT id, format('h3_res{}_{}', res, unnest(['s3', 's3_https', 'proxy'])) AS asset,
       unnest(['s3://forecasts/' || path,
               'https://store.example/forecasts/' || replace(path, '=', '%3D'),
               'https://proxy.example/' || path]) AS href,
       'application/vnd.apache.parquet' AS type,
       format('H3 resolution {} ({})', res, unnest(['S3', 'S3 HTTPS', 'Proxy'])) AS title
FROM folders
