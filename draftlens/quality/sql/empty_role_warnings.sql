WITH played AS (
    SELECT *, game_duration >= 900 AND team_position <> '' AS is_valid FROM ${participants}
),
current AS (
    SELECT run_folder, patch
    FROM played
    WHERE is_valid AND regexp_full_match(patch, '[0-9]{1,9}\.[0-9]{1,9}')
    QUALIFY row_number() OVER (
        PARTITION BY run_folder ORDER BY string_split(patch, '.')::INTEGER[] DESC, patch DESC
    ) = 1
),
picks AS (
    SELECT run_folder, patch, team_position, champion_name, count(*) AS games FROM played WHERE is_valid GROUP BY ALL
),
lists AS (
    SELECT run_folder, team_position,
           run_folder IN (SELECT run_folder FROM ${backfill_run_reports}) AS publishes,
           patch,
           coalesce(any_value(removed), 0) AS rows_removed,
           coalesce(sum(games), 0)::BIGINT AS games,
           count(*) FILTER (games >= 10) AS listed
    FROM (
        SELECT run_folder, unnest(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY']) AS team_position
        FROM (SELECT DISTINCT run_folder FROM ${dated_files})
    )
    LEFT JOIN (SELECT run_folder, count(*) AS removed FROM played WHERE NOT is_valid GROUP BY ALL) USING (run_folder)
    LEFT JOIN current USING (run_folder)
    LEFT JOIN picks USING (run_folder, patch, team_position)
    GROUP BY run_folder, team_position, patch
)
SELECT *, CASE WHEN publishes AND listed = 0 THEN if(previous_listed > 0, 'emptied', 'empty') END AS warning
FROM (
    SELECT *, (
        SELECT max_by(listed, run_folder) FROM lists earlier
        WHERE earlier.publishes AND earlier.team_position = run.team_position AND earlier.run_folder < run.run_folder
    ) AS previous_listed
    FROM lists run
)
