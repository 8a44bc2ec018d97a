SELECT * FROM ${new_match_ids}
