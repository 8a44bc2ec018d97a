SELECT * FROM match_history WHERE queue_id = 420 AND game_start >= TIMESTAMPTZ '2026-02-23 06:00:00+00'
