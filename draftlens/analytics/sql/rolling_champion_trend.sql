WITH facts AS (
    SELECT *, timezone('UTC', game_start)::DATE AS played FROM ${match_player_facts} WHERE game_start IS NOT NULL
),
days AS (
    SELECT day, (SELECT count(DISTINCT match_id) FROM facts WHERE played BETWEEN day - 6 AND day) AS matches
    FROM (SELECT DISTINCT played AS day FROM facts)
)
SELECT champion_name, team_position, day,
       count(*) FILTER (played = day) AS games,
       count(*) AS games_7d,
       count(*) FILTER (win) / count(*) AS win_rate_7d,
       count(*) / matches AS pick_rate_7d,
       sum(kills + assists) / greatest(sum(deaths), 1) AS avg_kda_7d
FROM (SELECT DISTINCT champion_name, team_position, played AS day FROM facts)
JOIN days USING (day)
JOIN facts USING (champion_name, team_position)
WHERE played BETWEEN day - 6 AND day
GROUP BY champion_name, team_position, day, matches
