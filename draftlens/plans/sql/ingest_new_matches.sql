SELECT match_id,
       CASE WHEN match_id IN (SELECT match_id FROM processed_ledger) THEN 'already_processed'
            WHEN payload IS NOT NULL THEN 'saved'
            ELSE 'skipped' END AS status,
       run_date,
       sha256(payload) AS payload_sha256
FROM ${distinct_match_ids} LEFT JOIN ${write_raw_partition} USING (match_id)
