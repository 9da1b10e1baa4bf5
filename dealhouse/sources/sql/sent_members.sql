SELECT page_id, record_no, sf_object, fetched_at, id, field_name,
       record -> ('/' || field_name) AS value
FROM (SELECT *, record ->> 'Id' AS id, unnest(json_keys(record)) AS field_name FROM sent_records)
WHERE field_name <> 'attributes'
