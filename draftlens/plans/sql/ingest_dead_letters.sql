SELECT kind, item, count(*) AS occurrences
FROM (
    SELECT 'no_identity' AS kind, concat_ws('/', request_tier, page, pos) AS item
    FROM ${ladder_players} WHERE player_key IS NULL
    UNION ALL
    SELECT 'unresolved', player_key FROM ${resolve_identities} WHERE puuid IS NULL
    UNION ALL
    SELECT 'no_history', player_tag FROM ${player_tag} WHERE puuid NOT IN (SELECT puuid FROM match_history)
    UNION ALL
    SELECT 'no_document', match_id FROM ${ingest_new_matches} WHERE status = 'skipped'
)
GROUP BY ALL
