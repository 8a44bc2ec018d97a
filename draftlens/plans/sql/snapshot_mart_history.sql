-- The whole mart is rebuilt for every load day. Whole-number arithmetic makes exact halves go away from zero.
WITH staged AS (
    SELECT *
    FROM ${stage_participants}
    JOIN (SELECT DISTINCT timezone('UTC', loaded_at)::DATE AS day FROM raw_matches)
        ON timezone('UTC', loaded_at)::DATE <= day
    WHERE patch IS NOT NULL
),
totals AS (
    SELECT day, champion_name, team_position, patch,
           count(*) AS games_played,
           count(*) FILTER (win) AS wins,
           (sum(kills) + sum(assists))::BIGINT AS takedowns,
           CASE WHEN sum(deaths) < 1 THEN 1 ELSE sum(deaths) END::BIGINT AS lives
    FROM staged
    GROUP BY ALL
),
marts AS (
    SELECT day, champion_name, team_position, patch,
           struct_pack(
               games_played,
               wins,
               win_rate := ((20000 * wins + games_played) // (2 * games_played)) / 10000,
               pick_rate := ((20000 * games_played + teams) // (2 * teams)) / 10000,
               avg_kda := sign(takedowns) * ((200 * abs(takedowns) + lives) // (2 * lives)) / 100
           ) AS figures
    FROM totals
    JOIN (SELECT day, patch, 2 * count(DISTINCT match_id) AS teams FROM staged GROUP BY ALL) USING (day, patch)
    WHERE games_played >= 20
),
changes AS (
    SELECT * FROM marts
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY champion_name, team_position, patch ORDER BY day)
)
SELECT champion_name, team_position, patch,
       (row_number() OVER in_order)::INTEGER AS version, day AS valid_from, lead(day) OVER in_order AS valid_to,
       unnest(figures)
FROM changes
WINDOW in_order AS (PARTITION BY champion_name, team_position, patch ORDER BY day)
