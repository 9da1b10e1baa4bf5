-- Open deals with their account, and with amounts that sum to 0 where they are null.
SELECT deal.*, coalesce(amount, 0) AS counted,
       coalesce(amount::DECIMAL(28, 2) * probability * 0.01, 0) AS weighted,
       account.* RENAME (account_id AS found_account_id)
FROM current_opportunities AS deal
LEFT JOIN dim_accounts AS account ON account.account_id = deal.account_id
WHERE is_closed IS NOT TRUE
