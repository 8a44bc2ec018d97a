WITH runs AS (
    SELECT DATE '2026-02-26' + day::INTEGER AS run_date,
           TIMESTAMPTZ '2026-02-26 06:00:00+00' + to_hours(24 * day) AS run_time
    FROM range(5) days(day)
),
visible AS (
    SELECT run_date, run_time, puuid, match_id, max(game_start) AS game_start
    FROM runs
    JOIN ${tracked_player_history} ON game_start < run_time AND game_start >= run_time - INTERVAL 168 HOURS
    WHERE queue_id = 420
    GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT run_date, run_time, match_id
    FROM visible
    QUALIFY row_number() OVER (PARTITION BY run_date, puuid ORDER BY game_start DESC, match_id DESC) <= 5
),
saved AS (
    SELECT match_id, run_date AS saved_on, payload
    FROM candidates JOIN match_documents USING (match_id)
    WHERE payload IS NOT NULL AND fetched_at < run_time AND match_id NOT IN (SELECT match_id FROM processed_ledger)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY run_date, fetched_at, payload) = 1
)
SELECT run_date, match_id,
       CASE WHEN match_id IN (SELECT match_id FROM processed_ledger) OR saved_on < run_date THEN 'already_processed'
            WHEN saved_on = run_date THEN 'saved'
            ELSE 'skipped' END AS status,
       CASE WHEN saved_on = run_date THEN sha256(payload) END AS payload_sha256
FROM candidates LEFT JOIN saved USING (match_id)
