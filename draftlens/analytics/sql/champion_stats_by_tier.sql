SELECT tier, patch, team_position, champion_name,
       count(*) AS games,
       count(*) FILTER (win) / count(*) AS win_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY tier, patch, team_position) AS pick_share,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
FROM (
    SELECT * REPLACE (coalesce(tier, 'UNTRACKED') AS tier)
    FROM ${match_player_facts} LEFT JOIN ${player_tiers} USING (puuid)
)
GROUP BY tier, patch, team_position, champion_name
