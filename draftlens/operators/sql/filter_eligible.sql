SELECT *
FROM ${champion_stats}
WHERE patch IN ${current_patch}
  AND games_played >= 10
  AND team_position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
