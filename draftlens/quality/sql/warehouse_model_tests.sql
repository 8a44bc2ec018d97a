WITH raw AS (SELECT info, count(*) OVER (PARTITION BY match_id) AS loads FROM raw_matches),
staged AS ${stage_participants},
mart AS ${champion_stats_mart},
results(model, test, rows_checked, failures) AS (
    SELECT 'raw_matches', 'unique_match_id', count(*), count(*) FILTER (loads > 1) FROM raw
    UNION ALL SELECT 'raw_matches', 'not_null_info', count(*), count(*) - count(info) FROM raw
    UNION ALL SELECT 'stg_matches', 'not_null_champion_name', count(*), count(*) - count(champion_name) FROM staged
    UNION ALL SELECT 'stg_matches', 'not_null_win', count(*), count(*) - count(win) FROM staged
    UNION ALL SELECT 'stg_matches', 'not_null_kills', count(*), count(*) - count(kills) FROM staged
    UNION ALL SELECT 'stg_matches', 'not_null_deaths', count(*), count(*) - count(deaths) FROM staged
    UNION ALL SELECT 'stg_matches', 'not_null_assists', count(*), count(*) - count(assists) FROM staged
    UNION ALL SELECT 'stg_matches', 'not_null_patch', count(*), count(*) - count(patch) FROM staged
    UNION ALL SELECT 'stg_matches', 'accepted_team_position', count(*),
                     count(*) FILTER (team_position NOT IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')) FROM staged
    UNION ALL SELECT 'fct_champion_stats', 'not_null_champion_name', count(*), count(*) - count(champion_name) FROM mart
    UNION ALL SELECT 'fct_champion_stats', 'not_null_avg_kda', count(*), count(*) - count(avg_kda) FROM mart
    UNION ALL SELECT 'fct_champion_stats', 'range_pick_rate', count(*),
                     count(*) FILTER (pick_rate < 0 OR pick_rate > 1) FROM mart
)
SELECT *, failures = 0 AS passed FROM results
