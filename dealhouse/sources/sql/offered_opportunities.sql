SELECT fields.id, fields.accountid, fields.name, fields.stagename, fields.amount,
       fields.probability, fields.closedate, fields.type, fields.forecastcategoryname,
       fields.isclosed, fields.iswon, fields.leadsource, fields.nextstep, fields.campaignid,
       fields.ownerid, fields.currencyisocode, fields.isdeleted, fields.createddate,
       fields.lastmodifieddate, fields.systemmodstamp, fields.deliveryinstallationstatus__c,
       fields.trackingnumber__c, fields.ordernumber__c, fields.currentgenerators__c,
       fields.maincompetitors__c, fetched_at, changed_at, is_due
FROM offered_records
WHERE sf_object = 'Opportunity'
