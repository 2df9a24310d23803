-- The listing rows of well-named forecast files.
SELECT source_listing.*, model,
       try_strptime(regexp_extract(object_key, '([0-9]{10})_f[0-9]+_f[0-9]+_[0-9]+\.nc$', 1), '%Y%m%d%H') AS init_time
FROM source_listing JOIN forecast_models ON code = regexp_extract(object_key, '^([^/]*)/', 1)
WHERE year(init_time) > 0
