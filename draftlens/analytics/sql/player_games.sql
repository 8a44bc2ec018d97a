-- One fact row per player and match.
SELECT * FROM ${match_player_facts}
WHERE puuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, puuid ORDER BY slot) = 1
