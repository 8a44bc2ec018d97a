SELECT match_id FROM processed_ledger UNION SELECT match_id FROM ${attach_match_documents}
