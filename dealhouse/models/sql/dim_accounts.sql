SELECT account_id, account_name, account_number, account_type, industry, annual_revenue,
       number_of_employees, billing_city, billing_state, billing_country, is_active,
       systemmodstamp AS source_last_modified_at, extracted_at AS raw_extracted_at
FROM current_accounts
