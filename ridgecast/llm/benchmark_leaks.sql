WITH scripts AS (
    SELECT '([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}'
           || '\x{20000}-\x{3FFFF}])' AS unspaced
), items AS (
    SELECT DISTINCT item_id, text,
           regexp_extract_all(lower(regexp_replace(text, unspaced, ' \1 ', 'g')), '[\pL\pM\pN]+') AS words
    FROM benchmark, scripts
), sought AS (
    SELECT DISTINCT item_id, text AS item_text, array_to_string(words[i : i + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS i FROM items) WHERE len(words) >= 1
), searched AS MATERIALIZED (
    SELECT doc_id, lower(regexp_replace(text, unspaced, ' \1 ', 'g')) AS folded,
           regexp_replace(' ' || folded || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS spaced
    FROM documents, scripts
), found AS (
    SELECT doc_id, item_id, any_value(n_shingles) AS n_shingles, count(*) AS shared
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id, item_text) AS n_shingles FROM sought)
    JOIN searched ON contains(spaced, ' ' || shingle || ' ')
    GROUP BY doc_id, item_id, item_text
)
SELECT doc_id, item_id, shared / n_shingles AS containment FROM found WHERE 100 * shared >= 80 * n_shingles
