SELECT DISTINCT ON (contact_id)
       * EXCLUDE (is_deleted, created_at, last_modified_at, dag_run_id), 1::BIGINT AS row_priority
FROM stage_contacts
WHERE is_deleted IS NOT TRUE
ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC
