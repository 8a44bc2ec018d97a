WITH players AS (
    SELECT player_key, min(inline_puuid) AS own FROM ${ladder_players} WHERE player_key IS NOT NULL GROUP BY ALL
),
offers AS (
    SELECT *,
           (SELECT min(nullif(puuid, '')) FROM identity_cache WHERE summoner_id = player_key) AS cached,
           (SELECT min(nullif(puuid, '')) FROM player_directory WHERE summoner_id = player_key) AS looked_up
    FROM players
)
SELECT player_key,
       coalesce(own, cached, looked_up) AS puuid,
       CASE WHEN own IS NOT NULL THEN 'inline'
            WHEN cached IS NOT NULL THEN 'cache'
            WHEN looked_up IS NOT NULL THEN 'lookup'
            ELSE 'unresolved' END AS origin,
       left(sha256(coalesce(own, cached, looked_up)), 8) AS player_tag
FROM offers
