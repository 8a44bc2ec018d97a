SELECT file_path, match_id, game_duration, game_start_ms, game_end_ms, len(participants)::INTEGER AS participants
FROM ${sound_files}
