SELECT match_id, 'earlier' AS origin, 1::BIGINT AS ledger_entries, 0::BIGINT AS stored_copies FROM processed_ledger
UNION ALL
SELECT match_id, 'this_run', 1, 1 FROM ${attach_match_documents}
