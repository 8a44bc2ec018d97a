WITH documents AS (SELECT fetched_at, payload, payload IS NULL AS no_answer FROM match_documents)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(*) AS responses,
       count(*) FILTER (no_answer) AS failed,
       count(reason) FILTER (NOT no_answer) AS malformed,
       malformed / nullif(responses - failed, 0) AS malformed_ratio,
       10 * malformed > responses - failed AS alert
FROM ${parsed_documents}
GROUP BY hour_start
