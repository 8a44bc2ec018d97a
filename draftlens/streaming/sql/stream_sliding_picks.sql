WITH picks AS (
    SELECT DISTINCT match_id, slot, champion_name, win, game_start_ms
    FROM ${participants}
    WHERE game_duration >= 900 AND team_position <> '' AND game_start_ms IS NOT NULL
)
SELECT to_timestamp((floor(game_start_ms / 21600000) - slides_back) * 21600) AS window_start,
       champion_name,
       count(*) AS picks,
       count(*) FILTER (win) AS wins,
       avg(win::INTEGER) AS win_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM picks)
GROUP BY ALL
