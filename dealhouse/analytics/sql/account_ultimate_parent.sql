WITH RECURSIVE descent(account_id, root_id, depth, status) AS (
    SELECT account_id, account_id, 0, if(parent_account_id IS NULL, 'rooted', 'broken')
    FROM current_accounts AS top
    WHERE NOT EXISTS (FROM current_accounts WHERE account_id = top.parent_account_id)
    UNION ALL
    SELECT child.account_id, root_id, depth + 1, status
    FROM descent JOIN current_accounts AS child ON child.parent_account_id = descent.account_id
)
SELECT account_id, root_id, depth, coalesce(status, 'cycle') AS status
FROM current_accounts LEFT JOIN descent USING (account_id)
WHERE account_id IS NOT NULL
