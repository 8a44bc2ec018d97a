SELECT file_path, run_folder, reason FROM ${parsed_files} WHERE reason IS NOT NULL
