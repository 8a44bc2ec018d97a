WITH documents AS ${dated_files},
stored AS (
    SELECT regexp_replace(string_split(file_path, '/')[-1], '\.json$', '') AS match_id,
           count(*) AS files,
           count(*) - count(reason) AS sound_files,
           max(run_folder) AS last_folder
    FROM ${parsed_documents}
    GROUP BY 1
)
SELECT match_id, 'not_in_ledger' AS issue, files, sound_files, last_folder
FROM stored ANTI JOIN processed_ledger USING (match_id)
UNION ALL
SELECT match_id, 'no_file', 0, 0, NULL FROM processed_ledger ANTI JOIN stored USING (match_id)
UNION ALL
SELECT match_id, 'only_malformed', files, sound_files, last_folder FROM stored WHERE sound_files = 0
UNION ALL
SELECT match_id, 'stored_twice', files, sound_files, last_folder FROM stored WHERE files > 1
