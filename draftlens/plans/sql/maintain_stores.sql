WITH expired AS (
    SELECT * FROM ${dated_files}
    WHERE run_folder < '2026-02-16' AND run_folder < (SELECT max(run_folder) FROM ${dated_files})
),
stored AS (
    SELECT 'raw' AS store, run_folder, payload AS text FROM match_files ANTI JOIN expired USING (file_path)
    UNION ALL
    SELECT 'quarantine', run_folder, payload FROM expired ANTI JOIN ${sound_files} USING (file_path)
    UNION ALL
    SELECT 'archive', run_folder,
           concat_ws('|', file_path, slot, match_id, champion_name, team_position, win, kills, deaths, assists,
                     game_duration, patch)
    FROM expired JOIN ${flatten_participants} USING (file_path)
    UNION ALL
    SELECT 'ledger', '', match_id FROM processed_ledger
    UNION ALL
    SELECT 'cache', '', summoner_id || '|' || puuid FROM identity_cache
)
SELECT store, run_folder, count(*) AS entries, sum(('0x' || sha256(coalesce(text, ''))[:8])::BIGINT)::BIGINT AS checksum
FROM stored
GROUP BY ALL
