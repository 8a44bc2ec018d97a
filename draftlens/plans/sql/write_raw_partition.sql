SELECT *, TIMESTAMPTZ '2026-03-02 06:00:00+00' AS landed_at, DATE '2026-03-02' AS run_date
FROM ${attach_match_documents}
