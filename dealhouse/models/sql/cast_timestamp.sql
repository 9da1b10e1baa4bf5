SELECT id, extracted_at, as_instant(createddate) AS createddate,
       as_instant(lastmodifieddate) AS lastmodifieddate,
       as_instant(systemmodstamp) AS systemmodstamp
FROM landed_contacts
