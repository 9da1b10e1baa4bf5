SELECT opportunity_id, opportunity_name, account_id, account_name, industry, account_type,
       stage_name, amount, probability, close_date
FROM open_deals
WHERE close_date BETWEEN '2024-01-01' AND '2024-04-30'
  AND industry IN ('Technology', 'Manufacturing', 'Retail', 'Banking')
  AND account_type IN ('Customer - Direct', 'Customer - Channel', 'Prospect')
  AND stage_name IN ('Qualification', 'Needs Analysis', 'Value Proposition',
                     'Proposal/Price Quote', 'Negotiation/Review')
  AND is_active
