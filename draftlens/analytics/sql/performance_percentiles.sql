SELECT match_id, slot, kda, gold_per_minute,
       cume_dist() OVER (PARTITION BY patch, team_position ORDER BY kda) AS kda_percentile,
       CASE WHEN gold IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY patch, team_position, gold IS NULL ORDER BY gold_per_minute)
       END AS gold_percentile
FROM (
    SELECT *, (kills + assists) / greatest(deaths, 1) AS kda, (60 * gold) / game_duration AS gold_per_minute
    FROM ${match_player_facts}
)
