-- uses: archive_rows, cell_id_convert
-- The empty first branch only sets the column order.
WITH valid AS (
    SELECT model, run_date, run_hour, legacy.h3_res, ids.h3_index, valid_time,
           if(isfinite(COLUMNS('_(deg|c|ms|hpa|m|6hr|gkg|pas)$|^moisture')),
              COLUMNS('_(deg|c|ms|hpa|m|6hr|gkg|pas)$|^moisture'), NULL)::DOUBLE
    FROM legacy_forecast AS legacy JOIN cell_id_convert AS ids ON id_text = legacy.h3_index
    WHERE is_valid
)
SELECT * FROM archive_rows WHERE false
UNION BY NAME
SELECT model, run_date, run_hour, h3_res, h3_index, valid_time,
       (round(COLUMNS('_deg$')) + 0e0)::FLOAT,
       (round(COLUMNS('_(c|ms|hpa|m)$') * 10) / 10 + 0e0)::FLOAT,
       (round(COLUMNS('^precipitation') * 100) / 100 + 0e0)::FLOAT,
       (round(COLUMNS('_(gkg|pas)$') * 1000) / 1000 + 0e0)::FLOAT,
       (round(COLUMNS('^moisture') * 10000) / 10000 + 0e0)::FLOAT
FROM valid
