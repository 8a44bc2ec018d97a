SELECT *, wins / games AS win_rate,
       games / sum(games) OVER pick AS share_of_games,
       sum(wins) OVER pick / sum(games) OVER pick AS overall_win_rate
FROM (
    SELECT champion_name, team_position, least(game_duration // 300 * 5, 45)::INTEGER AS from_minute,
           count(*) AS games, count(*) FILTER (win) AS wins
    FROM ${match_player_facts}
    GROUP BY ALL
)
WINDOW pick AS (PARTITION BY champion_name, team_position)
