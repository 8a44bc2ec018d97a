WITH facts AS ${match_player_facts}
SELECT own.patch, team_position, own.champion_name, rival.champion_name AS opponent,
       count(*) AS games,
       count(*) FILTER (own.win) AS wins,
       count(*) FILTER (own.win) / count(*) AS win_rate,
       avg(own.gold - rival.gold) AS avg_gold_lead
FROM facts own JOIN facts rival USING (match_id, team_position)
WHERE own.team_id <> rival.team_id
GROUP BY ALL
