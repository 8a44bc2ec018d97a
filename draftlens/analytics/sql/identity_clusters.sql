WITH RECURSIVE links AS (
    SELECT *
    FROM (SELECT summoner_id, puuid FROM ladder_pages UNION FROM identity_cache UNION FROM player_directory)
    WHERE summoner_id <> '' AND puuid <> ''
),
neighbours AS (SELECT DISTINCT a.puuid, b.puuid AS other FROM links a JOIN links b USING (summoner_id)),
connected AS (
    SELECT summoner_id, puuid FROM links
    UNION
    SELECT summoner_id, other FROM connected JOIN neighbours USING (puuid)
)
SELECT summoner_id,
       min(puuid) AS cluster_id,
       count(*) OVER (PARTITION BY min(puuid)) AS summoner_ids,
       count(*) AS puuids,
       count(*) > 1 AS ambiguous
FROM connected
GROUP BY summoner_id
