-- A page is taken if all pages before it are there and full.
WITH entries AS (SELECT * FROM ${union_tiers} WHERE page >= 1),
full_pages AS (SELECT request_tier, page FROM entries GROUP BY ALL HAVING count(*) >= 205)
SELECT *
FROM entries e
WHERE page - 1 = (SELECT count(*) FROM full_pages f WHERE f.request_tier = e.request_tier AND f.page < e.page)
