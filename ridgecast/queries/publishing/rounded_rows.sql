-- uses: downscaled
-- The downscaled rows as they are stored.
SELECT region_id, model, init_time::DATE AS run_date, hour(init_time)::INT AS run_hour, h3_res, h3_index, valid_time,
       (round(COLUMNS('_deg$')) + 0e0)::FLOAT,
       (round(COLUMNS('_(c|ms|hpa|m)$') * 10) / 10 + 0e0)::FLOAT,
       (round(COLUMNS('^precipitation') * 100) / 100 + 0e0)::FLOAT,
       (round(COLUMNS('_(gkg|pas)$') * 1000) / 1000 + 0e0)::FLOAT,
       (round(COLUMNS('^moisture') * 10000) / 10000 + 0e0)::FLOAT
FROM downscaled
