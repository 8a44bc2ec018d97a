SELECT champion_name, team_position, patch,
       count(*) AS games_played,
       count(*) FILTER (win) AS wins,
       wins / games_played AS win_rate,
       games_played / min(matches) AS pick_rate,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
FROM (SELECT *, count(DISTINCT match_id) OVER (PARTITION BY patch) AS matches FROM ${match_player_facts})
GROUP BY champion_name, team_position, patch
