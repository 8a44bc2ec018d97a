SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY game_start DESC, match_id DESC)::INTEGER AS recency
FROM (
    SELECT puuid, match_id, max(game_start) AS game_start
    FROM match_history
    WHERE queue_id = 420 AND game_start IS NOT NULL
    GROUP BY ALL
)
QUALIFY recency <= 5
