SELECT contact_id, account_id, account_name, account_type, industry, full_name, email, title,
       department, lead_source, owner_id,
       systemmodstamp AS source_last_modified_at, extracted_at AS raw_extracted_at
FROM current_contacts LEFT JOIN dim_accounts USING (account_id)
