WITH texts AS (
    SELECT h3_index AS id_text, count(*) AS n_rows FROM legacy_forecast WHERE h3_index IS NOT NULL GROUP BY ALL
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(id_text, ' *[0-9a-fA-F]{15,16} *')
                   THEN try_cast('0x' || trim(id_text, ' ') AS BIGINT) END AS id
    FROM texts
), fields AS (
    SELECT *, (id >> 52) & 15 AS res, (id >> 45) & 127 AS base,
           [(id >> (45 - 3 * place)) & 7 FOR place IN range(1, 16)] AS digits
    FROM parsed
)
SELECT id_text,
       coalesce((id >> 56) = 8 AND base < 122
                AND [digit < 7 FOR digit IN digits] = [place <= res FOR place IN range(1, 16)]
                AND NOT (base IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)
                         AND coalesce([digit FOR digit IN digits IF digit > 0][1], 0) = 1), false) AS is_valid,
       if(is_valid, id, NULL) AS h3_index, if(is_valid, res::INT, NULL) AS h3_res,
       if(is_valid, printf('%x', id), NULL) AS canonical_hex, n_rows
FROM fields
