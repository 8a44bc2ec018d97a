WITH damaged AS (
    SELECT match_id, issue FROM ${audit_ledger_against_store} WHERE issue IN ('only_malformed', 'no_file')
),
documents AS (
    SELECT match_id AS wanted_id, 'service' AS source, fetched_at AS source_time, payload AS text, payload
    FROM match_documents SEMI JOIN damaged USING (match_id)
    UNION ALL
    SELECT match_id, 'warehouse', loaded_at, info,
           '{"metadata": {"matchId": ' || to_json(match_id) || '}, "info": ' || info || '}'
    FROM raw_matches SEMI JOIN damaged USING (match_id)
    WHERE json_valid(info)
),
chosen AS (
    SELECT match_id, source, source_time, sha256(text) AS source_sha256,
           if(game_duration >= 900, len(list_filter(participants, lambda p: p.team_position <> '')), 0) AS valid_rows
    FROM ${parsed_documents}
    WHERE reason IS NULL AND match_id = wanted_id
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source, source_time DESC, text DESC) = 1
)
SELECT match_id, issue, coalesce(source, 'lost') AS source, source_time, source_sha256, valid_rows
FROM damaged LEFT JOIN chosen USING (match_id)
