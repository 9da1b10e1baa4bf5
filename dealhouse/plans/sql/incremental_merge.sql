SELECT DISTINCT ON (contact_id)
       * EXCLUDE (is_deleted, created_at, last_modified_at, dag_run_id), 1::BIGINT AS row_priority
FROM stage_contacts
WHERE is_deleted IS NOT TRUE AND contact_id IS NOT NULL
ORDER BY extracted_at < TIMESTAMPTZ '2024-01-16 00:00:00Z',
         systemmodstamp DESC NULLS LAST, extracted_at DESC
