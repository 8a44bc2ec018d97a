SELECT run_folder,
       count(*) AS files,
       count(reason) AS malformed,
       count(reason) / count(*) AS malformed_ratio,
       10 * count(reason) <= count(*) AS passed
FROM ${parsed_files}
GROUP BY ALL
