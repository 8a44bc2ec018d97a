SELECT * FROM match_history WHERE puuid IN (SELECT puuid FROM ${player_tag})
