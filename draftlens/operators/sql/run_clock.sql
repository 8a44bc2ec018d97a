SELECT timezone('UTC', game_start)::DATE AS day,
       count(*) AS history_rows,
       count(*) FILTER (game_start >= TIMESTAMPTZ '2026-02-23 06:00:00+00') AS rows_in_lookback,
       epoch(TIMESTAMPTZ '2026-02-23 06:00:00+00')::BIGINT AS lookback_start_seconds,
       DATE '2026-03-02' AS run_date,
       '2026-03-02T06:00:00Z' AS run_stamp
FROM match_history
GROUP BY day
