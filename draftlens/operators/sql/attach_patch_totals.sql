SELECT *
FROM ${champion_totals}
JOIN (SELECT patch, count(DISTINCT match_id) AS matches FROM ${filter_valid} GROUP BY ALL) USING (patch)
