WITH sampled AS (
    SELECT *, count(DISTINCT match_id) OVER (PARTITION BY patch) AS matches
    FROM ${filter_valid}
    WHERE ('0x' || left(sha256(match_id), 8))::BIGINT % 10 = 0
)
SELECT champion_name, team_position, patch,
       count(*) AS sample_games,
       10 * count(*) AS estimated_games,
       avg(win::INTEGER) AS win_rate,
       count(*) / min(matches) AS pick_rate,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
FROM sampled
GROUP BY ALL
