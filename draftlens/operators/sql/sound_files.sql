-- The parsed match files that are not malformed.
SELECT * FROM ${parsed_files} WHERE reason IS NULL
