SELECT grouping(f.patch, f.team_position, f.champion_name)::INTEGER AS level,
       coalesce(f.patch, '*') AS patch,
       coalesce(f.team_position, '*') AS team_position,
       coalesce(f.champion_name, '*') AS champion_name,
       count(*) AS games,
       count(*) FILTER (win) AS wins,
       count(DISTINCT match_id) AS matches,
       count(DISTINCT puuid) AS players,
       wins / games AS win_rate,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda
FROM ${match_player_facts} f
GROUP BY CUBE (f.patch, f.team_position, f.champion_name)
HAVING games > 0
