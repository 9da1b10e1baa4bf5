SELECT sf_object, id, systemmodstamp AS source_text, as_instant(systemmodstamp) AS changed_at,
       as_flag(isdeleted) IS NOT TRUE AS is_live, extracted_at, dag_run_id
FROM (SELECT 'Account' AS sf_object, * FROM landed_accounts
      UNION ALL BY NAME SELECT 'Contact' AS sf_object, * FROM landed_contacts
      UNION ALL BY NAME SELECT 'Opportunity' AS sf_object, * FROM landed_opportunities)
