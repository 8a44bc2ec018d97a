SELECT game_version, patch, count(*) AS files FROM ${sound_files} GROUP BY ALL
