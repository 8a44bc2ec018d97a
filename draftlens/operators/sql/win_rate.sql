SELECT champion_name, team_position, patch, win_rate FROM ${champion_stats}
