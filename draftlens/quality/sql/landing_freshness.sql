WITH delays AS (
    SELECT run_folder, floor((epoch_ms(landed_at) - game_end_ms) / 1000)::BIGINT AS delay
    FROM ${sound_files}
    WHERE game_end_ms IS NOT NULL
)
SELECT run_folder,
       count(*) AS files,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds,
       count(*) FILTER (delay > 86400) AS late_files
FROM delays
GROUP BY run_folder
