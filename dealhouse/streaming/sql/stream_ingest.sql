SELECT * EXCLUDE (fetched_at, changed_at, is_due),
       fetched_at AS extracted_at, 'stream_ingest' AS dag_run_id
FROM offered_opportunities
