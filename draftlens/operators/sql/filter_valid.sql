SELECT * FROM ${flatten_participants} WHERE game_duration >= 900 AND team_position <> ''
