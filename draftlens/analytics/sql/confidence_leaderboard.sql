WITH terms AS (
    SELECT *, wins / games AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * games)) / (1 + z * z / games) AS centre,
           z * sqrt(p * (1 - p) / games + z * z / (4 * games * games)) / (1 + z * z / games) AS margin
    FROM ${champions_by_role}
),
bounded AS (
    SELECT team_position, champion, games, wins,
           CASE WHEN wins = 0 THEN 0 ELSE centre - margin END AS lower_bound,
           CASE WHEN wins = games THEN 1 ELSE centre + margin END AS upper_bound,
           rank AS raw_rank
    FROM terms
)
SELECT * EXCLUDE (raw_rank),
       row_number() OVER (PARTITION BY team_position ORDER BY lower_bound DESC, champion)::INTEGER AS rank,
       raw_rank
FROM bounded
