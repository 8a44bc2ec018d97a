SELECT patch, staged_games, coalesce(mart_games, 0)::BIGINT AS mart_games
FROM (SELECT patch, count(*) AS staged_games FROM ${stage_participants} GROUP BY ALL)
LEFT JOIN (SELECT patch, sum(games_played) AS mart_games FROM ${champion_stats_mart} GROUP BY ALL) USING (patch)
