WITH RECURSIVE played AS (SELECT DISTINCT puuid, match_id FROM match_history WHERE queue_id = 420),
starters AS (SELECT puuid FROM ${player_tiers} WHERE tier = 'CHALLENGER'),
reached(puuid, hops, source_puuid) USING KEY (puuid) AS (
    SELECT puuid, 0, puuid FROM starters
    UNION ALL
    SELECT other.puuid, min(hops) + 1, min(source_puuid)
    FROM reached JOIN played own USING (puuid) JOIN played other USING (match_id)
    WHERE other.puuid NOT IN (SELECT puuid FROM recurring.reached)
    GROUP BY other.puuid
)
SELECT * FROM reached
