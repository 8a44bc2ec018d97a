WITH sides AS (
    SELECT file_path, match_id, participants,
           list_filter(participants, lambda p: p.team_id = 100) AS blue,
           list_filter(participants, lambda p: p.team_id = 200) AS red
    FROM ${sound_files}
),
checked AS (
    SELECT file_path, match_id, unnest([
        CASE WHEN len(participants) <> 10 THEN 'participant_count' END,
        CASE WHEN len(blue) <> 5 OR len(red) <> 5 THEN 'team_sizes' END,
        CASE WHEN [
                 [len([p FOR p IN blue IF p.team_position = role]), len([p FOR p IN red IF p.team_position = role])]
                 FOR role IN ['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY']
             ] <> [[1, 1], [1, 1], [1, 1], [1, 1], [1, 1]]
             THEN 'roles' END,
        CASE WHEN [list_distinct([p.win FOR p IN blue]), list_distinct([p.win FOR p IN red])]
                  NOT IN ([[true], [false]], [[false], [true]])
             THEN 'winner' END,
        CASE WHEN list_unique([p.champion_name FOR p IN participants]) < len(participants) THEN 'mirror_pick' END,
        CASE WHEN list_unique([p.puuid FOR p IN participants]) < list_count([p.puuid FOR p IN participants])
             THEN 'repeated_player' END
    ]) AS issue
    FROM sides
)
SELECT file_path, issue, match_id FROM checked WHERE issue IS NOT NULL
