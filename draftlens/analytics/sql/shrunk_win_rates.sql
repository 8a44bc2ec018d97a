WITH with_mean AS (
    SELECT *, sum(wins) OVER peers / sum(games_played) OVER peers AS m
    FROM ${champion_stats}
    WINDOW peers AS (PARTITION BY patch, team_position)
),
with_variance AS (
    SELECT *, greatest(0, (sum(games_played * (win_rate - m) ** 2) OVER peers - count(*) OVER peers * m * (1 - m))
                          / sum(games_played) OVER peers) AS v
    FROM with_mean
    WINDOW peers AS (PARTITION BY patch, team_position)
)
SELECT champion_name, team_position, patch, games_played, win_rate, m AS prior_mean,
       m + CASE WHEN v = 0 THEN 0 ELSE games_played * v / (games_played * v + m * (1 - m)) END * (win_rate - m)
           AS shrunk_win_rate
FROM with_variance
