SELECT match_id, game_start, first_fetched_at,
       floor((epoch_us(first_fetched_at) - epoch_us(game_start)) / 1000000)::BIGINT AS wait_seconds,
       CASE WHEN wait_seconds IS NULL THEN 'waiting' WHEN wait_seconds <= 21600 THEN 'on_time' ELSE 'late' END AS status
FROM (SELECT match_id, min(game_start) AS game_start FROM ${filter_recent_ranked} GROUP BY ALL)
LEFT JOIN (
    SELECT match_id, min(fetched_at) AS first_fetched_at FROM match_documents WHERE payload IS NOT NULL GROUP BY ALL
) USING (match_id)
