-- Each document's overlap with the benchmark, in DuckDB's dialect.
WITH tokenised AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark
    )
), onward AS MATERIALIZED (
    SELECT row_no, is_item, item_id, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM tokenised
    )
), hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.place, doc.place + len(item.ahead))) AS place
    FROM (SELECT * FROM onward WHERE is_item AND len(ahead) = least(n_words, 13)) AS item
    JOIN (
        SELECT row_no, place, ahead[:size] AS ahead
        FROM onward, (SELECT DISTINCT least(len(words), 13) AS size FROM tokenised WHERE is_item)
        WHERE NOT is_item
    ) AS doc ON doc.ahead = item.ahead
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(found.n_hit, 0) AS n_hit,
       coalesce(found.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM tokenised
LEFT JOIN found USING (row_no)
WHERE NOT is_item
