-- All recent ranked matches of each tracked player, numbered from the newest.
SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY game_start DESC, match_id DESC)::INTEGER AS recency
FROM (
    SELECT puuid, match_id, max(game_start) AS game_start
    FROM ${filter_recent_ranked}
    WHERE puuid IN (SELECT puuid FROM ${player_tag})
    GROUP BY ALL
)
