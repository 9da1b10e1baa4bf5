SELECT opportunity_id, account_id, account_name, opportunity_name, stage_name, amount, probability,
       close_date, opportunity_type, is_closed, is_won, currency_iso_code,
       systemmodstamp AS source_last_modified_at, extracted_at AS raw_extracted_at
FROM current_opportunities LEFT JOIN dim_accounts USING (account_id)
