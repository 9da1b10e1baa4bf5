SELECT * FROM raw_upsert ANTI JOIN scan_incremental USING (id)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00Z', 'run_2024-01-31' FROM scan_incremental
