SELECT DISTINCT patch,
       try_cast(regexp_extract(patch, '^([0-9]{1,9})\.[0-9]{1,9}$', 1) AS INTEGER) AS major,
       try_cast(regexp_extract(patch, '^[0-9]{1,9}\.([0-9]{1,9})$', 1) AS INTEGER) AS minor
FROM ${sound_files}
