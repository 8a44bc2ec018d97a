WITH documents AS (SELECT run_folder AS batch, payload FROM ${ingest_increment})
SELECT * EXCLUDE (batch) FROM ${batch_reports}
