SELECT * REPLACE (coalesce(tier, request_tier) AS tier)
FROM ladder_pages
WHERE request_tier IN ('CHALLENGER', 'GRANDMASTER')
