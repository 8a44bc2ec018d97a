-- Whole-number arithmetic, so that exact halves go away from zero.
WITH staged AS (SELECT * FROM ${stage_participants} WHERE patch IS NOT NULL),
totals AS (
    SELECT champion_name, team_position, patch,
           count(*) AS games_played,
           count(*) FILTER (win) AS wins,
           (sum(kills) + sum(assists))::BIGINT AS takedowns,
           CASE WHEN sum(deaths) < 1 THEN 1 ELSE sum(deaths) END::BIGINT AS lives
    FROM staged
    GROUP BY ALL
)
SELECT champion_name, team_position, patch, games_played, wins,
       ((20000 * wins + games_played) // (2 * games_played)) / 10000 AS win_rate,
       ((20000 * games_played + teams) // (2 * teams)) / 10000 AS pick_rate,
       sign(takedowns) * ((200 * abs(takedowns) + lives) // (2 * lives)) / 100 AS avg_kda
FROM totals
JOIN (SELECT patch, 2 * count(DISTINCT match_id) AS teams FROM staged GROUP BY ALL) USING (patch)
WHERE games_played >= 20
