WITH players AS (
    SELECT match_id, loaded_at, doc ->> 'gameDuration' AS duration, string_split(doc ->> 'gameVersion', '.') AS version,
           unnest(json_extract(doc, '$.participants[*]')) AS p
    FROM (SELECT *, CASE WHEN json_valid(info) THEN info::JSON END AS doc FROM raw_matches)
)
SELECT match_id, loaded_at,
       p ->> 'championName' AS champion_name,
       p ->> 'teamPosition' AS team_position,
       CASE p ->> 'win' WHEN 'true' THEN true WHEN 'false' THEN false END AS win,
       try_cast(regexp_extract(p ->> 'kills', '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS kills,
       try_cast(regexp_extract(p ->> 'deaths', '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS deaths,
       try_cast(regexp_extract(p ->> 'assists', '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS assists,
       try_cast(regexp_extract(duration, '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS game_duration,
       version[1] || '.' || version[2] AS patch
FROM players
WHERE game_duration >= 900 AND team_position <> ''
