SELECT DISTINCT puuid, player_tag FROM ${resolve_identities} WHERE puuid IS NOT NULL
