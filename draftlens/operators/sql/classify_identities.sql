SELECT request_tier, page, pos, player_key,
       CASE WHEN inline_puuid IS NOT NULL THEN 'inline'
            WHEN player_key IS NOT NULL THEN 'needs_lookup'
            ELSE 'dropped' END AS route
FROM ${ladder_players}
