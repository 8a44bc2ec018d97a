SELECT champion_name, team_position, patch,
       count(*) AS games_played,
       count(*) FILTER (win) AS wins,
       sum(kills)::BIGINT AS total_kills,
       sum(deaths)::BIGINT AS total_deaths,
       sum(assists)::BIGINT AS total_assists
FROM ${filter_valid}
GROUP BY ALL
