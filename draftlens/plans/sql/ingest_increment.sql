SELECT 'raw/2026-03-02/matches/' || match_id || '.json' AS file_path, '2026-03-02' AS run_folder, payload
FROM ${attach_match_documents}
UNION ALL
SELECT file_path, run_folder, payload FROM ${scan_latest_partition} WHERE NOT EXISTS ${new_match_ids}
