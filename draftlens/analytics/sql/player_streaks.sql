WITH numbered AS (
    SELECT puuid, win,
           row_number() OVER (PARTITION BY puuid ORDER BY game_start, match_id) AS number,
           row_number() OVER (PARTITION BY puuid, win ORDER BY game_start, match_id) AS number_among_alike
    FROM ${player_games}
    WHERE game_start IS NOT NULL
),
streaks AS (
    SELECT puuid, win, count(*) AS length, max(number) AS last_game
    FROM numbered
    GROUP BY puuid, win, number - number_among_alike
)
SELECT puuid,
       max(last_game) AS games,
       coalesce(max(length) FILTER (win), 0) AS longest_win_streak,
       coalesce(max(length) FILTER (NOT win), 0) AS longest_loss_streak,
       arg_max(CASE WHEN win THEN length ELSE -length END, last_game) AS current_streak
FROM streaks
GROUP BY puuid
