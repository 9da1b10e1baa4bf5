WITH batch AS (
    SELECT * EXCLUDE (fetched_at, changed_at, is_due) FROM offered_accounts WHERE is_due
)
SELECT * FROM standing_accounts ANTI JOIN batch USING (id)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00Z', 'run_2024-01-31' FROM batch
