SELECT page_id, record_no, sf_object, true AS readable, record ->> 'Id' AS id,
       record ->> 'Name' AS name, record ->> 'SystemModstamp' AS systemmodstamp,
       (record ->> 'IsDeleted')::BOOLEAN AS is_deleted
FROM sent_records
UNION ALL
SELECT page_id, 0, sf_object, false, NULL, NULL, NULL, NULL FROM parsed_pages WHERE records IS NULL
