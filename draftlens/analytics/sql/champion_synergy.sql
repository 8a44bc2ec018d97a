WITH held AS (
    SELECT *, avg(won::INTEGER) OVER (PARTITION BY champion) AS own_rate
    FROM (SELECT match_id, team_id, won, unnest(champions) AS champion FROM ${teams})
)
SELECT a.champion AS champion_a, b.champion AS champion_b,
       count(*) AS teams,
       avg(a.won::INTEGER) AS win_rate,
       (min(a.own_rate) + min(b.own_rate)) / 2 AS expected_win_rate,
       win_rate / nullif(expected_win_rate, 0) AS lift
FROM held a JOIN held b USING (match_id, team_id)
WHERE a.champion < b.champion
GROUP BY champion_a, champion_b
HAVING teams >= 10
