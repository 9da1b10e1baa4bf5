SELECT id AS account_id, name AS account_name, accountnumber AS account_number,
       type AS account_type, industry, as_money(annualrevenue) AS annual_revenue,
       as_integer(numberofemployees) AS number_of_employees, website, phone, ownerid AS owner_id,
       parentid AS parent_account_id, billingcity AS billing_city, billingstate AS billing_state,
       billingcountry AS billing_country, shippingcity AS shipping_city,
       shippingstate AS shipping_state, shippingcountry AS shipping_country,
       as_flag(isdeleted) AS is_deleted, as_flag(active__c) AS is_active,
       as_integer(numberoflocations__c) AS number_of_locations,
       as_date(slaexpirationdate__c) AS sla_expiration_date,
       as_instant(systemmodstamp) AS systemmodstamp, extracted_at, dag_run_id
FROM landed_accounts
