SELECT unnest(['current_opportunities', 'fact_opportunities']) AS model,
       'account_id' AS column_name, opportunity_id, account_id
FROM current_opportunities ANTI JOIN current_accounts USING (account_id)
WHERE account_id IS NOT NULL
