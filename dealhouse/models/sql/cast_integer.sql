SELECT id, extracted_at, as_integer(numberofemployees) AS numberofemployees,
       as_integer(numberoflocations__c) AS numberoflocations__c
FROM landed_accounts
