WITH RECURSIVE games AS (SELECT *, count(*) OVER (PARTITION BY puuid) AS played FROM ${player_games}),
partners AS (
    SELECT a.puuid, b.puuid AS partner
    FROM games a JOIN games b USING (match_id, team_id)
    WHERE a.puuid <> b.puuid
    GROUP BY a.puuid, b.puuid, a.played, b.played
    HAVING count(*) >= 3 AND 5 * count(*) >= greatest(a.played, b.played)
),
connected AS (
    SELECT puuid, puuid AS member FROM partners
    UNION
    SELECT connected.puuid, partner FROM connected JOIN partners ON partners.puuid = member
)
SELECT puuid,
       (SELECT count(*) FROM partners WHERE partners.puuid = connected.puuid) AS partners,
       min(member) AS group_id,
       count(*) AS group_size
FROM connected
GROUP BY puuid
