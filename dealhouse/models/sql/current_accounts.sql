SELECT DISTINCT ON (account_id)
       * EXCLUDE (is_deleted, number_of_locations, sla_expiration_date, dag_run_id),
       1::BIGINT AS row_priority
FROM stage_accounts
WHERE is_deleted IS NOT TRUE
ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC
