SELECT page_id, sf_object, fetched_at,
       generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record
FROM parsed_pages
