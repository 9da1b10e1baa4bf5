SELECT 'Account' AS sf_object, * FROM landed_accounts
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (extracted_at, dag_run_id))))
UNION ALL
SELECT 'Contact', * FROM landed_contacts
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (extracted_at, dag_run_id))))
UNION ALL
SELECT 'Opportunity', * FROM landed_opportunities
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (extracted_at, dag_run_id))))
