WITH copies AS (
    SELECT match_id, landed_at,
           row(patch, game_duration, list_transform(participants, lambda p: row(
               p.champion_name, p.team_position, p.win, p.kills, p.deaths, p.assists
           ))) AS content
    FROM ${sound_files}
)
SELECT match_id,
       count(*) AS files,
       count(DISTINCT content) AS versions,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM copies
GROUP BY match_id
HAVING versions > 1
