SELECT pair.key AS summoner_id,
       min(pair.value ->> '$') AS least_puuid,
       max(pair.value ->> '$') AS greatest_puuid,
       count(DISTINCT file_path) AS files
FROM (SELECT * FROM ${readable_state_files} WHERE kind = 'identity_cache' AND json_type(state) = 'OBJECT'),
     json_each(state) pair
WHERE pair.key <> '' AND (pair.value ->> '$') <> ''
GROUP BY ALL
