WITH documents AS (
    SELECT 'all' AS batch, payload FROM match_files UNION ALL SELECT 'all', payload FROM ${attach_match_documents}
)
SELECT * EXCLUDE (batch) FROM ${batch_reports}
