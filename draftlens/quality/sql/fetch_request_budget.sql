WITH counts AS (
    SELECT 'ladder_page' AS request, sum(entries // 205 + 1) AS needed, 0 AS avoided
    FROM (
        SELECT count(pos) AS entries
        FROM (VALUES ('CHALLENGER'), ('GRANDMASTER')) tiers(request_tier)
        LEFT JOIN ${assemble_ladder} USING (request_tier)
        GROUP BY request_tier
    )
    UNION ALL
    SELECT 'identity_lookup', count(*) FILTER (origin IN ('lookup', 'unresolved')), count(*) FILTER (origin = 'cache')
    FROM ${resolve_identities}
    UNION ALL
    SELECT 'player_history', count(DISTINCT puuid), count(puuid) - count(DISTINCT puuid) FROM ${resolve_identities}
    UNION ALL
    SELECT 'match_document', count(*), (SELECT count(*) FROM ${recent_matches_per_player}) - count(*)
    FROM ${new_match_ids}
)
SELECT request, needed::BIGINT AS needed, avoided::BIGINT AS avoided, needed::DOUBLE * 120 / 100 / 60 AS minutes
FROM counts
