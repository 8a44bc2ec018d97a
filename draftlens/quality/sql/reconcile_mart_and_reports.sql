SELECT champion_name, team_position, patch,
       report.games_played AS report_games, report.wins AS report_wins, report.pick_rate AS report_pick_rate,
       mart.games_played AS mart_games, mart.wins AS mart_wins, mart.pick_rate AS mart_pick_rate,
       CASE WHEN mart_games IS NULL THEN 'report_only'
            WHEN report_games IS NULL THEN 'mart_only'
            WHEN (report_games, report_wins) = (mart_games, mart_wins) THEN 'equal'
            ELSE 'differs' END AS status
FROM (SELECT * FROM ${champion_stats} WHERE games_played >= 10) report
FULL JOIN (SELECT * FROM ${champion_stats_mart} WHERE champion_name IS NOT NULL) mart
    USING (champion_name, team_position, patch)
