-- The best tier that lists each tracked player.
SELECT puuid, min(request_tier) AS tier
FROM ${ladder_players} JOIN ${resolve_identities} USING (player_key)
WHERE puuid IS NOT NULL
GROUP BY ALL
