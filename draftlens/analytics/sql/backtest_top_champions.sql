WITH played AS (
    SELECT *, date_trunc('week', timezone('UTC', game_start))::DATE AS week
    FROM ${match_player_facts}
    WHERE game_start IS NOT NULL
),
tested AS (
    SELECT week, patch
    FROM played
    WHERE regexp_full_match(patch, '[0-9]{1,9}\.[0-9]{1,9}') AND week + 7 IN (SELECT week FROM played)
    QUALIFY row_number() OVER (PARTITION BY week ORDER BY string_split(patch, '.')::INTEGER[] DESC, patch DESC) = 1
),
trials AS (
    SELECT min_games, unnest(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY']) AS team_position
    FROM (SELECT unnest([1, 5, 10, 20, 50, 100]) AS min_games)
),
weekly AS (
    SELECT week, team_position, champion_name, count(*) AS games, count(*) FILTER (win) AS wins
    FROM played JOIN tested USING (week, patch)
    GROUP BY ALL
),
picks AS (
    SELECT *
    FROM weekly JOIN trials USING (team_position)
    WHERE games >= min_games
    QUALIFY row_number() OVER (
        PARTITION BY week, min_games, team_position ORDER BY wins / games DESC, champion_name
    ) <= 2
),
following AS (
    SELECT week - 7 AS week, team_position, champion_name, count(*) AS next_games, count(*) FILTER (win) AS next_wins
    FROM played
    GROUP BY ALL
)
SELECT min_games, team_position,
       count(games) AS picks,
       coalesce(sum(games), 0)::BIGINT AS games,
       sum(wins) / sum(games) AS win_rate,
       coalesce(sum(next_games), 0)::BIGINT AS next_games,
       sum(next_wins) / sum(next_games) AS next_win_rate
FROM trials
LEFT JOIN picks USING (min_games, team_position)
LEFT JOIN following USING (week, team_position, champion_name)
GROUP BY min_games, team_position
