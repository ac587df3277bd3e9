-- The quality signals of each document and the verdict of the default rules, in DuckDB's dialect.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row_no, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row_no
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n_dup_lines, 0) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 2 * lines.n_dup_lines <= n_lines
           AND 2 * len(regexp_extract_all(text, '[A-Z]')) <= word_chars
           AND 2 * len(regexp_extract_all(text, '[A-Za-z]|[^\x00-\x7F]')) >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM docs
LEFT JOIN lines USING (row_no)
LEFT JOIN covered USING (row_no)
