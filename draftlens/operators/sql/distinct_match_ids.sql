SELECT match_id, count(*) AS listed_by, max(game_start) AS game_start FROM ${recent_matches_per_player} GROUP BY ALL
