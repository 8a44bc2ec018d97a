WITH roles AS (
    SELECT patch, team_position, sum(picks)::BIGINT AS games, list(picks ORDER BY picks DESC) AS counts
    FROM (SELECT patch, team_position, champion_name, count(*) AS picks FROM ${match_player_facts} GROUP BY ALL)
    GROUP BY ALL
)
SELECT patch, team_position, games,
       len(counts) AS champions,
       list_sum(counts[1:5]) / games AS top5_share,
       1 / list_sum([(picks / games) ** 2 FOR picks IN counts]) AS effective_champions,
       list_min([n FOR n IN generate_series(1, len(counts)) IF 2 * list_sum(counts[1:n]) >= games])::INTEGER
           AS champions_for_half
FROM roles
