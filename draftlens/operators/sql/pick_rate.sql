SELECT champion_name, team_position, patch, pick_rate AS per_match, pick_rate / 2 AS per_team FROM ${champion_stats}
