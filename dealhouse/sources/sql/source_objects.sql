SELECT unnest(['Account', 'Contact', 'Opportunity']) AS sf_object
