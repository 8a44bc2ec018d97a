WITH numbered AS (
    SELECT *, match_id NOT IN (SELECT match_id FROM processed_ledger) AS is_new FROM ${numbered_recent_matches}
)
SELECT *, matches / nullif((SELECT count(DISTINCT match_id) FROM numbered), 0) AS coverage
FROM (
    SELECT cap::INTEGER AS cap,
           (SELECT count(DISTINCT match_id) FROM numbered WHERE recency <= cap) AS matches,
           (SELECT count(DISTINCT match_id) FROM numbered WHERE recency <= cap AND is_new) AS new_matches,
           (SELECT count(DISTINCT puuid) FROM numbered WHERE recency > cap) AS players_capped
    FROM generate_series(1, 20) caps(cap)
)
