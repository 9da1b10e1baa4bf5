WITH RECURSIVE families(head, member) AS (
    SELECT account_id, account_id FROM current_accounts WHERE account_id IS NOT NULL
    UNION
    SELECT head, account_id
    FROM families JOIN current_accounts ON parent_account_id = member AND account_id IS NOT NULL
)
SELECT head AS account_id, count(DISTINCT member) AS family_size, count(counted) AS open_count,
       coalesce(sum(counted), 0) AS open_amount, coalesce(sum(weighted), 0) AS weighted_amount
FROM families LEFT JOIN open_deals ON open_deals.account_id = member
GROUP BY head
