WITH judged AS (
    SELECT file_path, run_folder, reason IS NOT NULL AS was_malformed, payload AS original,
           CASE WHEN reason = 'bad_duration' THEN payload::JSON END AS doc
    FROM ${dated_files} JOIN (SELECT file_path, reason FROM ${parsed_files}) USING (file_path)
),
tried AS (
    WITH documents AS (
        SELECT * EXCLUDE (doc),
               CASE WHEN (doc ->> '$.info.gameDuration') IS NULL AND doc IS NOT NULL
                    THEN json_merge_patch(doc, {'info': {'gameDuration': doc -> '$.info.gameLength'}}::JSON)::VARCHAR
               END AS payload,
               payload AS mended
        FROM judged
    )
    SELECT run_folder, was_malformed, reason IS NULL AS is_recovered, if(reason IS NULL, mended, original) AS payload
    FROM ${parsed_documents}
),
runs AS (
    SELECT run_folder,
           count(*) FILTER (is_recovered) AS recovered,
           count(*) FILTER (was_malformed AND NOT is_recovered) AS still_malformed
    FROM tried
    GROUP BY ALL
    HAVING recovered > 0
),
documents AS (SELECT run_folder AS batch, payload FROM tried SEMI JOIN runs USING (run_folder))
SELECT run_folder, coalesce(report, 'failed') AS report, coalesce(team_position, 'ALL') AS team_position,
       coalesce(rank, 0) AS rank, champion, games, wins, win_rate, pick_rate, avg_kda, patch, total_matches,
       total_champions_tracked, recovered, still_malformed
FROM runs LEFT JOIN ${batch_reports} ON batch = run_folder
