SELECT puuid,
       count(*) AS games,
       count(DISTINCT champion_name) AS champions,
       avg(win::INTEGER) AS win_rate,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda,
       first(champion_name ORDER BY on_champion DESC, champion_name) AS main_champion,
       first(team_position ORDER BY in_role DESC, team_position) AS main_role,
       max(on_champion) / count(*) AS main_champion_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY puuid, champion_name) AS on_champion,
           count(*) OVER (PARTITION BY puuid, team_position) AS in_role
    FROM ${player_games}
)
GROUP BY puuid
