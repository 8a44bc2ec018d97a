SELECT * FROM match_files WHERE run_folder = (SELECT max(run_folder) FROM ${dated_files})
