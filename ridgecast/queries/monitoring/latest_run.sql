SELECT model, object_key, modified,
       try_strptime(regexp_extract(split_part(object_key, '/', -1), '[0-9]{10}'), '%Y%m%d%H') AS init_time
FROM source_listing JOIN forecast_models ON code = regexp_extract(object_key, '^([^/]*)/', 1)
WHERE ends_with(object_key, '.nc')
QUALIFY row_number() OVER (PARTITION BY model ORDER BY modified DESC, object_key DESC) = 1
