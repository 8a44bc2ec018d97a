WITH weekly AS (
    SELECT date_trunc('week', timezone('UTC', game_start))::DATE AS week_start, team_position, champion_name,
           count(*) AS games, count(*) FILTER (win) / count(*) AS win_rate
    FROM ${match_player_facts}
    WHERE game_start IS NOT NULL AND team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    GROUP BY ALL
    HAVING games >= 10
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start, team_position ORDER BY win_rate DESC, champion_name
    )::INTEGER AS rank
    FROM weekly
)
SELECT new.*, old.rank AS previous_rank, old.rank - new.rank AS places_gained
FROM ranked new
LEFT JOIN ranked old
    ON old.week_start = new.week_start - 7
    AND old.team_position = new.team_position AND old.champion_name = new.champion_name
