SELECT id AS contact_id, accountid AS account_id, firstname AS first_name, lastname AS last_name,
       name AS full_name, email, phone, mobilephone AS mobile_phone, title, department,
       leadsource AS lead_source, ownerid AS owner_id, as_flag(isdeleted) AS is_deleted,
       as_instant(createddate) AS created_at, as_instant(lastmodifieddate) AS last_modified_at,
       as_instant(systemmodstamp) AS systemmodstamp, extracted_at, dag_run_id
FROM landed_contacts
