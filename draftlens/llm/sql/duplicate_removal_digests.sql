WITH places AS (
    SELECT doc_id, data, unnest(generate_series(1, octet_length(data))) AS place
    FROM (SELECT doc_id, encode(text) AS data FROM documents)
), bytes AS (
    SELECT doc_id,
           place,
           hex(data[place:place]) AS byte,
           if(place + 399 <= octet_length(data), md5_number(data[place:place + 399]), NULL) AS span
    FROM places
), repeats AS (
    SELECT doc_id, place, byte, count(span) OVER (PARTITION BY span) > 1 AS repeated FROM bytes
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed FROM repeats
), openings AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id,
       count(byte) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN openings USING (doc_id)
GROUP BY doc_id
