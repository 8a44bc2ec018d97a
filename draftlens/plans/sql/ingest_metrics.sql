WITH entries AS ${ladder_players}, identities AS ${resolve_identities}, candidates AS ${ingest_new_matches}
SELECT 'entries_challenger' AS metric, count(*) AS value FROM entries WHERE request_tier = 'CHALLENGER'
UNION ALL SELECT 'entries_grandmaster', count(*) FROM entries WHERE request_tier = 'GRANDMASTER'
UNION ALL SELECT 'entries_without_id', count(*) FROM entries WHERE player_key IS NULL
UNION ALL SELECT 'identities_inline', count(*) FROM identities WHERE origin = 'inline'
UNION ALL SELECT 'identities_cache', count(*) FROM identities WHERE origin = 'cache'
UNION ALL SELECT 'identities_lookup', count(*) FROM identities WHERE origin = 'lookup'
UNION ALL SELECT 'identities_unresolved', count(*) FROM identities WHERE origin = 'unresolved'
UNION ALL SELECT 'players_tracked', count(DISTINCT puuid) FROM identities
UNION ALL SELECT 'ids_seen', count(*) FROM candidates
UNION ALL SELECT 'ids_processed', count(*) FROM candidates WHERE status = 'already_processed'
UNION ALL SELECT 'ids_new', count(*) FROM candidates WHERE status <> 'already_processed'
UNION ALL SELECT 'documents_saved', count(*) FROM candidates WHERE status = 'saved'
UNION ALL SELECT 'documents_skipped', count(*) FROM candidates WHERE status = 'skipped'
