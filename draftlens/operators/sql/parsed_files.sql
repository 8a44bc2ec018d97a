-- All match files, parsed.
WITH documents AS (SELECT * FROM match_files)
SELECT * FROM ${parsed_documents}
