WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), spans AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS span, count(*) OVER ahead AS span_words
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, span_words = 20 AND row_number() OVER (PARTITION BY span ORDER BY doc_id, place) > 1 AS repeated
    FROM spans
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
