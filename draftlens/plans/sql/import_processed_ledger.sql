SELECT match_id,
       CASE WHEN stored.match_id IS NULL THEN 'file' ELSE 'table' END AS origin,
       coalesce(files, 0) AS files
FROM processed_ledger stored FULL JOIN ${read_processed_ledger} USING (match_id)
