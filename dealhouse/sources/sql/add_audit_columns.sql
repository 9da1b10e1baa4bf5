SELECT * EXCLUDE (fetched_at, changed_at, is_due),
       TIMESTAMPTZ '2024-01-31 00:00:00Z' AS extracted_at, 'run_2024-01-31' AS dag_run_id
FROM offered_contacts
WHERE is_due
