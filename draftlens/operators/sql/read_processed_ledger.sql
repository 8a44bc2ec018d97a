SELECT match_id, count(DISTINCT file_path) AS files
FROM (
    SELECT file_path,
           unnest(CASE json_type(state) WHEN 'ARRAY' THEN state ->> '$[*]' WHEN 'OBJECT' THEN json_keys(state) END)
               AS match_id
    FROM ${readable_state_files}
    WHERE kind = 'processed_ledger'
)
WHERE match_id IS NOT NULL
GROUP BY ALL
