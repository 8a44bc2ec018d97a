SELECT *,
       row_number() OVER (ORDER BY patch DESC, win_rate DESC, champion_name NULLS FIRST, team_position)::INTEGER
           AS sort_position
FROM ${champion_stats_mart}
ORDER BY sort_position
