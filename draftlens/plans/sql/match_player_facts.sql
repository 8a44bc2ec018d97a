SELECT *
FROM (
    SELECT match_id, unnest(participants, recursive := true), game_duration,
           timezone('UTC', epoch_ms(game_start_ms)) AS game_start, patch
    FROM ${latest_copies}
)
WHERE game_duration >= 900 AND team_position <> ''
