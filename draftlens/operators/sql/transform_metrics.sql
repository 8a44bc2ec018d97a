WITH parsed AS (SELECT *, game_duration >= 900 AND team_position <> '' AS valid FROM ${participants})
SELECT (SELECT count(*) FROM match_files) AS files,
       (SELECT count(reason) FROM ${parsed_files}) AS malformed,
       count(*) AS rows_parsed,
       count(*) FILTER (game_duration < 900) AS rows_remake,
       count(*) FILTER (game_duration >= 900 AND team_position = '') AS rows_no_role,
       count(*) FILTER (valid) AS rows_valid,
       count(DISTINCT (champion_name, team_position, patch)) FILTER (valid) AS stat_groups,
       count(DISTINCT patch) FILTER (valid) AS patches,
       count(DISTINCT match_id) FILTER (valid) AS matches,
       count(DISTINCT champion_name) FILTER (valid) AS champions
FROM parsed
