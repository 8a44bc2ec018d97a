-- The assembled ladder with each entry's player key and inline puuid.
SELECT request_tier, page, pos,
       coalesce(nullif(summoner_id, ''), nullif(puuid, '')) AS player_key,
       nullif(puuid, '') AS inline_puuid
FROM ${assemble_ladder}
