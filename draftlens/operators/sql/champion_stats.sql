SELECT champion_name, team_position, patch, games_played, wins,
       wins / games_played AS win_rate,
       games_played / matches AS pick_rate,
       (total_kills + total_assists) / greatest(total_deaths, 1) AS avg_kda
FROM ${attach_patch_totals}
