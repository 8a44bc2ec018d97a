WITH looked_up AS (SELECT player_key AS summoner_id, puuid FROM ${resolve_identities} WHERE origin = 'lookup')
SELECT *, true AS added FROM looked_up
UNION ALL
SELECT *, false FROM identity_cache WHERE summoner_id NOT IN (SELECT summoner_id FROM looked_up)
