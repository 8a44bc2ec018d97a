-- What the erased store must say, worked out from the original files.
WITH erased AS (
    SELECT coalesce(list(DISTINCT puuid), []) AS puuids
    FROM identity_cache ANTI JOIN ${resolve_identities} USING (puuid)
    WHERE puuid <> ''
),
files AS (
    SELECT file_path, payload, puuids,
           CASE WHEN file_path IN (SELECT file_path FROM ${sound_files}) THEN payload::JSON END AS doc
    FROM match_files, erased
),
named AS (
    SELECT *,
           doc -> '$.info.participants[*]' AS participants,
           list_transform(participants, lambda p: p ->> 'puuid') AS playing,
           doc ->> '$.metadata.participants[*]' AS listed
    FROM files
)
SELECT file_path,
       CASE WHEN list_has_any(playing || listed, puuids) THEN 'redacted'
            WHEN doc IS NULL AND len(list_filter(puuids, lambda id: contains(payload, id))) > 0 THEN 'emptied'
            ELSE 'kept' END AS action,
       len(list_filter(playing, lambda id: id <> '' AND NOT list_contains(puuids, id)))::INTEGER AS players,
       len(list_filter(listed, lambda id: id <> '' AND NOT list_contains(puuids, id)))::INTEGER AS listed_players,
       (list_unique(json_keys(doc, '$.info')) + coalesce(list_sum(list_transform(participants, lambda p: list_unique(
           list_filter(json_keys(p), lambda key: key NOT IN ('puuid', 'summonerId', 'summonerName')
                                                 OR list_contains(puuids, p ->> 'puuid') IS NOT TRUE)
       ))), 0))::INTEGER AS fields
FROM named
