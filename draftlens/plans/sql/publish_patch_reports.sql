-- Each numeric patch's sound documents are a batch of their own. Only the total of matches covers all patches.
WITH documents AS (
    SELECT patch AS batch, payload FROM match_files JOIN (SELECT file_path, patch FROM ${sound_files}) USING (file_path)
)
SELECT batch AS report_patch,
       * EXCLUDE (batch) REPLACE (
           CASE WHEN rank = 0 THEN (SELECT count(DISTINCT match_id) FROM ${filter_valid}) END AS total_matches
       )
FROM ${batch_reports}
