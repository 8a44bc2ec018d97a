-- The last-landed sound file of each match.
SELECT * FROM ${sound_files}
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at DESC, file_path DESC) = 1
