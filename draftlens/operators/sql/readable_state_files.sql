-- The state files with their content as JSON, null where it is broken.
SELECT file_path, kind, CASE WHEN json_valid(content) THEN content::JSON END AS state FROM state_files
