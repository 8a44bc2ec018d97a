WITH RECURSIVE sides AS ${teams},
subsets AS (
    SELECT champions, won, []::VARCHAR[] AS members FROM sides
    UNION ALL
    SELECT champions, won, list_append(members, added)
    FROM (SELECT *, unnest(champions) AS added FROM subsets WHERE len(members) < 5)
    WHERE len(members) = 0 OR added > members[-1]
)
SELECT array_to_string(members, '|') AS core,
       len(members)::INTEGER AS core_size,
       count(*) AS teams,
       count(*) / (SELECT count(*) FROM sides) AS support,
       avg(won::INTEGER) AS win_rate
FROM subsets
WHERE len(members) >= 2
GROUP BY members
HAVING count(*) >= 10 AND 500 * count(*) >= (SELECT count(*) FROM sides)
