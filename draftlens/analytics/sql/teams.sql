-- Each side of a match with its distinct champions in ascending order, and whether all of it won.
SELECT match_id, team_id, list_sort(list(DISTINCT champion_name)) AS champions, bool_and(win) AS won
FROM ${match_player_facts}
WHERE team_id IS NOT NULL
GROUP BY ALL
