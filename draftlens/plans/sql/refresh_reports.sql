WITH documents AS (SELECT 'all' AS batch, payload FROM match_files)
SELECT * EXCLUDE (batch) FROM ${batch_reports}
