WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), measured AS (
    SELECT *,
           if(role = 'assistant', text, '') AS learned,
           CASE role WHEN 'system' THEN 11 WHEN 'user' THEN 13 WHEN 'assistant' THEN 10
                ELSE 19 + len(role) END AS marks,
           len(regexp_extract_all(
               text, '<\\*(/?s|\|(image|audio|document)\|)>|\[\\*(/?(SYS|INST|ROLE)|RESP|SAYS)\]'
           )) AS escapes
    FROM turns
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)) AS turns_sha256,
       sum(len(learned))::BIGINT AS loss_chars,
       sha256(string_agg(learned, '' ORDER BY turn NULLS FIRST, role, text)) AS loss_sha256,
       (3 + sum(len(text) + marks + escapes))::BIGINT AS formatted_chars
FROM measured
GROUP BY conv_id
