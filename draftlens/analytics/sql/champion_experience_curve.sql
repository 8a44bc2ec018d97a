SELECT champion_name,
       list_max([step FOR step IN [0, 1, 2, 5, 10, 20] IF step <= experience]) AS from_games,
       count(*) AS games,
       count(DISTINCT puuid) AS players,
       avg(win::INTEGER) AS win_rate,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid, champion_name ORDER BY game_start, match_id) - 1 AS experience
    FROM ${player_games}
    WHERE game_start IS NOT NULL
)
GROUP BY champion_name, from_games
