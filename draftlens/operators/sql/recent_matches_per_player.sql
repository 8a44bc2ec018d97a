SELECT * FROM ${numbered_recent_matches} WHERE recency <= 5
