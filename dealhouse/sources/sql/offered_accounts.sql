SELECT fields.id, fields.name, fields.accountnumber, fields.type, fields.industry,
       fields.annualrevenue, fields.numberofemployees, fields.website, fields.phone, fields.ownerid,
       fields.parentid, fields.billingstreet, fields.billingcity, fields.billingstate,
       fields.billingpostalcode, fields.billingcountry, fields.shippingstreet, fields.shippingcity,
       fields.shippingstate, fields.shippingpostalcode, fields.shippingcountry, fields.isdeleted,
       fields.createddate, fields.lastmodifieddate, fields.systemmodstamp,
       fields.customerpriority__c, fields.sla__c, fields.active__c, fields.numberoflocations__c,
       fields.upsellopportunity__c, fields.slaserialnumber__c, fields.slaexpirationdate__c,
       fetched_at, changed_at, is_due
FROM offered_records
WHERE sf_object = 'Account'
