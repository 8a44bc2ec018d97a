WITH valid AS ${filter_valid}
SELECT patch,
       'EUW' AS region,
       ['CHALLENGER', 'GRANDMASTER'] AS tiers,
       (SELECT count(DISTINCT match_id) FROM valid) AS total_matches,
       (SELECT count(DISTINCT champion_name) FROM valid WHERE valid.patch = newest.patch) AS total_champions_tracked,
       '2026-03-02T06:00:00Z' AS last_updated
FROM ${current_patch} newest
