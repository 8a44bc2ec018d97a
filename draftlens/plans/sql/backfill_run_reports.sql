WITH documents AS (SELECT run_folder AS batch, payload FROM ${dated_files})
SELECT batch AS run_folder, * EXCLUDE (batch) FROM ${batch_reports}
