SELECT *, if(target_id IN (SELECT id FROM landed_accounts), 'deleted', 'unknown') AS reason
FROM (SELECT 'contact_account' AS link, contact_id AS record_id, account_id AS target_id
      FROM current_contacts
      UNION ALL
      SELECT 'account_parent', account_id, parent_account_id FROM current_accounts)
ANTI JOIN current_accounts ON account_id = target_id
WHERE target_id IS NOT NULL
