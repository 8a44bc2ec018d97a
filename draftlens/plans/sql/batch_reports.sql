-- The report contents of each passing `batch` of `documents`, which the including statement defines.
WITH parsed AS ${parsed_documents},
valid AS (
    SELECT *
    FROM (
        SELECT batch, match_id, patch, game_duration, unnest(participants, recursive := true)
        FROM parsed
        WHERE reason IS NULL
    )
    WHERE game_duration >= 900 AND team_position <> ''
),
current AS (
    SELECT batch, patch, count(DISTINCT match_id) AS matches, count(DISTINCT champion_name) AS total_champions_tracked
    FROM valid
    WHERE regexp_full_match(patch, '[0-9]{1,9}\.[0-9]{1,9}')
      AND batch IN (SELECT batch FROM parsed GROUP BY batch HAVING 10 * count(reason) <= count(*))
    GROUP BY batch, patch
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY string_split(patch, '.')::INTEGER[] DESC, patch DESC) = 1
),
records AS (
    SELECT batch, team_position, champion_name AS champion, patch,
           row_number() OVER (
               PARTITION BY batch, team_position ORDER BY count(*) FILTER (win) / count(*) DESC, champion_name
           )::INTEGER AS rank,
           count(*) AS games,
           count(*) FILTER (win) AS wins,
           printf('%.3f', count(*) FILTER (win) / count(*))::DOUBLE AS win_rate,
           printf('%.3f', count(*) / matches)::DOUBLE AS pick_rate,
           printf('%.2f', sum(kills + assists)::BIGINT / greatest(sum(deaths), 1)::BIGINT)::DOUBLE AS avg_kda
    FROM valid JOIN current USING (batch, patch)
    WHERE team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    GROUP BY batch, team_position, champion_name, patch, matches
    HAVING count(*) >= 10
)
SELECT batch, report, team_position, rank, champion, games, wins, win_rate, pick_rate, avg_kda, patch,
       total_matches, total_champions_tracked
FROM (
    SELECT 'champions_by_role' AS report, * FROM records
    UNION ALL BY NAME
    SELECT 'top_champions' AS report, * EXCLUDE (wins, patch) FROM records WHERE rank <= 2
    UNION ALL BY NAME
    SELECT 'meta_summary' AS report, 'ALL' AS team_position, 0 AS rank, *
    FROM current JOIN (SELECT batch, count(DISTINCT match_id) AS total_matches FROM valid GROUP BY batch) USING (batch)
)
