SELECT * EXCLUDE (is_deleted, created_at, last_modified_at, dag_run_id), 1::BIGINT AS row_priority
FROM (SELECT DISTINCT ON (contact_id) *
      FROM stage_contacts
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC, is_deleted IS NOT TRUE)
WHERE contact_id IS NOT NULL AND is_deleted IS NOT TRUE
