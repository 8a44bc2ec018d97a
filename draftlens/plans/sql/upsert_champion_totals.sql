WITH documents AS ${dated_files},
first_copies AS (
    SELECT * FROM ${parsed_documents}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY run_folder, file_path) = 1
)
SELECT champion_name, team_position, patch,
       count(*) AS games_played,
       count(*) FILTER (win) AS wins,
       sum(kills)::BIGINT AS total_kills,
       sum(deaths)::BIGINT AS total_deaths,
       sum(assists)::BIGINT AS total_assists,
       count(*) FILTER (newest) AS added_games,
       CASE WHEN bool_and(newest) THEN 'inserted' WHEN bool_or(newest) THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT patch, game_duration, run_folder = (SELECT max(run_folder) FROM documents) AS newest,
           unnest(participants, recursive := true)
    FROM first_copies
)
WHERE game_duration >= 900 AND team_position <> ''
GROUP BY ALL
