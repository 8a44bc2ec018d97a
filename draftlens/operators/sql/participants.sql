-- One row per participant of every sound file, with all fields.
SELECT * EXCLUDE (participants), unnest(participants, recursive := true) FROM ${sound_files}
