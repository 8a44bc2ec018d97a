SELECT match_id, payload
FROM match_documents
WHERE payload IS NOT NULL AND match_id IN (SELECT match_id FROM ${new_match_ids})
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, payload) = 1
