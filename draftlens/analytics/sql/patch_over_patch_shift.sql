WITH facts AS (SELECT * FROM ${match_player_facts} WHERE regexp_full_match(patch, '[0-9]{1,9}\.[0-9]{1,9}')),
patches AS (
    SELECT patch, count(DISTINCT match_id) AS matches,
           lag(patch) OVER (ORDER BY string_split(patch, '.')::INTEGER[], patch) AS previous_patch
    FROM facts
    GROUP BY patch
),
picks AS (
    SELECT champion_name, team_position, patch, previous_patch, matches,
           count(*) AS games, count(*) FILTER (win) AS wins
    FROM facts JOIN patches USING (patch)
    GROUP BY ALL
    HAVING games >= 10
)
SELECT * EXCLUDE (p), win_rate_change / nullif(sqrt(p * (1 - p) * (1 / games + 1 / previous_games)), 0) AS z_score
FROM (
    SELECT champion_name, team_position, new.patch, new.previous_patch, new.games, old.games AS previous_games,
           new.wins / new.games - old.wins / old.games AS win_rate_change,
           new.games / new.matches - old.games / old.matches AS pick_rate_change,
           (new.wins + old.wins) / (new.games + old.games) AS p
    FROM picks new JOIN picks old USING (champion_name, team_position)
    WHERE old.patch = new.previous_patch
)
