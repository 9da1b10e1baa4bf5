SELECT account_id, account_name, coalesce(contacts, 0) AS contact_count,
       coalesce(deals, 0) AS deal_count, coalesce(size, 0) AS open_count,
       coalesce(counted, 0) AS open_amount, coalesce(weighted, 0) AS weighted_amount,
       coalesce(won, 0) AS won_amount,
       greatest(systemmodstamp, contact_changed, deal_changed) AS last_changed_at
FROM current_accounts
LEFT JOIN (SELECT account_id, count(*) AS contacts, max(systemmodstamp) AS contact_changed
           FROM current_contacts GROUP BY ALL) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS deals, max(systemmodstamp) AS deal_changed,
                  sum(amount) FILTER (is_closed AND is_won) AS won
           FROM current_opportunities GROUP BY ALL) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS size, sum(counted) AS counted, sum(weighted) AS weighted
           FROM open_deals GROUP BY ALL) USING (account_id)
WHERE account_id IS NOT NULL
