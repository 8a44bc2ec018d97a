WITH used AS (
    SELECT file_path, run_folder, doc -> 'info' AS info, count(*) OVER (PARTITION BY run_folder) AS folder_files
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM ${dated_files})
    WHERE json_type(doc, '$.info') = 'OBJECT'
),
objects AS (
    SELECT * EXCLUDE (info), 'info' AS level, info AS object FROM used
    UNION ALL
    SELECT * EXCLUDE (info), 'participant', unnest(json_extract(info, '$.participants[*]')) FROM used
),
fields AS (
    SELECT file_path, run_folder, folder_files, level, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM (SELECT * FROM objects WHERE json_type(object) = 'OBJECT'), json_each(object) entry
)
SELECT run_folder, level, field, json_type,
       count(DISTINCT file_path) AS files,
       count(DISTINCT file_path) / folder_files AS share,
       run_folder = min(run_folder) OVER (PARTITION BY level, field, json_type) AS is_new
FROM fields
GROUP BY run_folder, level, field, json_type, folder_files
