SELECT champion_name AS champion, team_position, patch, games_played AS games, wins,
       printf('%.3f', win_rate)::DOUBLE AS win_rate,
       printf('%.3f', pick_rate)::DOUBLE AS pick_rate,
       printf('%.2f', avg_kda)::DOUBLE AS avg_kda
FROM ${champion_stats}
