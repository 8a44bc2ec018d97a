SELECT summoner_id,
       coalesce(stored.puuid, least_puuid) AS puuid,
       CASE WHEN stored.puuid IS NULL THEN 'file' ELSE 'table' END AS origin,
       coalesce(files, 0) AS files,
       len(list_distinct([stored.puuid, least_puuid, greatest_puuid])) > 1 AS conflict
FROM identity_cache stored FULL JOIN ${read_identity_cache} USING (summoner_id)
