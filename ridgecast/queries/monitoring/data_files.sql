-- The listing rows of published data files.
SELECT * EXCLUDE (part), part.m AS model, try_cast(part.d AS DATE) + to_hours(try_cast(part.h AS INT)) AS init_time,
       try_cast(part.r AS INT) AS h3_res
FROM (
    SELECT *, regexp_extract(
        '/' || object_key,
        '/weather/model=([^/]+)/date=(\d{4}-\d\d-\d\d)/hour=(\d\d?)/h3_res=(\d\d?)/[^._/][^/]*\.parquet$',
        ['m', 'd', 'h', 'r']) AS part
    FROM output_listing
)
WHERE year(init_time) > 0 AND try_cast(part.h AS INT) < 24
