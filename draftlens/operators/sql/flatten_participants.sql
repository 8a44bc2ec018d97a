SELECT file_path, slot, match_id, champion_name, team_position, win, kills, deaths, assists, game_duration, patch
FROM ${participants}
