WITH paused AS (
    SELECT *, epoch_us(game_start) - lag(epoch_us(game_start)) OVER (PARTITION BY puuid ORDER BY game_start) AS pause
    FROM match_history
    WHERE game_start IS NOT NULL
)
SELECT puuid, min(game_start) AS first_start, max(game_start) AS last_start, count(DISTINCT match_id) AS matches
FROM (
    SELECT *, count(*) FILTER (pause > 7200000000) OVER (PARTITION BY puuid ORDER BY game_start) AS session FROM paused
)
GROUP BY puuid, session
