SELECT * FROM ${distinct_match_ids} WHERE match_id NOT IN (SELECT match_id FROM processed_ledger)
