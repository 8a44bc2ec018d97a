WITH target AS (
    SELECT match_id, loaded_at, CASE WHEN json_valid(info) THEN info::JSON END AS doc
    FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, info DESC NULLS LAST) = 1
),
loaded AS (
    SELECT match_id,
           CASE WHEN target.loaded_at IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           TIMESTAMPTZ '2026-03-02 06:00:00+00' AS loaded_at,
           game_version,
           len(participants)::INTEGER AS participant_count
    FROM ${latest_copies} LEFT JOIN target USING (match_id)
    WHERE target.loaded_at IS NULL OR landed_at > target.loaded_at
)
SELECT * FROM loaded
UNION ALL
SELECT match_id, 'kept', loaded_at, doc ->> 'gameVersion',
       CASE WHEN json_type(doc, '$.participants') = 'ARRAY' THEN json_array_length(doc, '$.participants') END::INTEGER
FROM target
WHERE match_id NOT IN (SELECT match_id FROM loaded)
