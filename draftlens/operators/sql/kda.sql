SELECT champion_name, team_position, patch, avg_kda FROM ${champion_stats}
