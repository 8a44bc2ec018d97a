WITH decided AS (
    SELECT patch, bool_and(win = (team_id = 100)) AS first_side_won
    FROM ${match_player_facts}
    WHERE team_id IN (100, 200)
    GROUP BY match_id, patch
    HAVING count(DISTINCT team_id) = 2 AND count(DISTINCT win = (team_id = 100)) = 1
),
patches AS (SELECT patch, count(*) AS n, count(*) FILTER (first_side_won) AS wins FROM decided GROUP BY patch)
SELECT patch, n AS matches, wins AS team_100_wins, wins / n AS win_rate,
       (wins + 1.9208 - 1.96 * sqrt(wins * (n - wins) / n + 0.9604)) / (n + 3.8416) AS lower_bound,
       (wins + 1.9208 + 1.96 * sqrt(wins * (n - wins) / n + 0.9604)) / (n + 3.8416) AS upper_bound
FROM patches
