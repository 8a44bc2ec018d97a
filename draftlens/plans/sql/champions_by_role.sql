SELECT team_position,
       row_number() OVER (PARTITION BY team_position ORDER BY wins / games_played DESC, champion_name)::INTEGER AS rank,
       champion_name AS champion, patch, games_played AS games, wins,
       printf('%.3f', win_rate)::DOUBLE AS win_rate,
       printf('%.3f', pick_rate)::DOUBLE AS pick_rate,
       printf('%.2f', avg_kda)::DOUBLE AS avg_kda
FROM ${filter_eligible}
