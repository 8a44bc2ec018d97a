SELECT match_id, info, loaded_at FROM raw_matches
