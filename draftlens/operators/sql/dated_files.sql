-- The match files in run folders that are named like a date.
SELECT * FROM match_files WHERE regexp_full_match(run_folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
