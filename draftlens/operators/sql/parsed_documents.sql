-- The typed fields of each row of `documents`, which the including statement defines, and why it is malformed.
WITH texts AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM documents
),
typed AS (
    SELECT *,
           doc ->> '$.metadata.matchId' AS match_id,
           doc ->> '$.info.gameVersion' AS game_version,
           trunc(try_cast(doc ->> '$.info.gameDuration' AS DECIMAL(38, 9)))::BIGINT AS game_duration,
           trunc(try_cast(doc ->> '$.info.gameStartTimestamp' AS DECIMAL(38, 9)))::BIGINT AS game_start_ms,
           trunc(try_cast(doc ->> '$.info.gameEndTimestamp' AS DECIMAL(38, 9)))::BIGINT AS game_end_ms,
           list_transform(json_extract(doc, '$.info.participants[*]'), lambda p, place: struct_pack(
               slot := (place - 1)::INTEGER,
               puuid := nullif(p ->> 'puuid', ''),
               team_id := trunc(try_cast(p ->> 'teamId' AS DOUBLE))::BIGINT,
               champion_name := p ->> 'championName',
               team_position := coalesce(p ->> 'teamPosition', ''),
               win := CASE p ->> 'win' WHEN 'true' THEN true WHEN 'false' THEN false END,
               kills := trunc(try_cast(p ->> 'kills' AS DOUBLE))::BIGINT,
               deaths := trunc(try_cast(p ->> 'deaths' AS DOUBLE))::BIGINT,
               assists := trunc(try_cast(p ->> 'assists' AS DOUBLE))::BIGINT,
               minions := trunc(try_cast(p ->> 'totalMinionsKilled' AS DOUBLE))::BIGINT,
               gold := trunc(try_cast(p ->> 'goldEarned' AS DOUBLE))::BIGINT
           )) AS participants
    FROM texts
)
SELECT * EXCLUDE (doc),
       array_to_string(string_split(coalesce(game_version, '0.0'), '.')[1:2], '.') AS patch,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.info') IS DISTINCT FROM 'OBJECT' THEN 'no_info'
            WHEN match_id IS NULL THEN 'no_match_id'
            WHEN game_duration IS NULL THEN 'bad_duration'
            WHEN json_type(doc, '$.info.participants') IS DISTINCT FROM 'ARRAY' THEN 'no_participants'
            WHEN len(list_filter(participants, lambda p: p.champion_name IS NULL OR p.win IS NULL
                     OR p.kills IS NULL OR p.deaths IS NULL OR p.assists IS NULL)) > 0 THEN 'bad_participant'
       END AS reason
FROM typed
