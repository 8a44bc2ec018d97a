SELECT patch, major, minor, valid_rows, matches,
       major IS NOT NULL
           AND row_number() OVER (ORDER BY major DESC NULLS LAST, minor DESC, patch DESC) = 1 AS is_current
FROM (SELECT patch, count(*) AS valid_rows, count(DISTINCT match_id) AS matches FROM ${filter_valid} GROUP BY ALL)
JOIN ${patch_sort_key} USING (patch)
