SELECT fields.id, fields.accountid, fields.firstname, fields.lastname, fields.name, fields.email,
       fields.phone, fields.mobilephone, fields.title, fields.department, fields.leadsource,
       fields.mailingstreet, fields.mailingcity, fields.mailingstate, fields.mailingpostalcode,
       fields.mailingcountry, fields.ownerid, fields.isdeleted, fields.createddate,
       fields.lastmodifieddate, fields.systemmodstamp, fields.level__c, fields.languages__c,
       fetched_at, changed_at, is_due
FROM offered_records
WHERE sf_object = 'Contact'
