-- records is null on a page that is not readable.
SELECT page_id, sf_object, fetched_at,
       CASE WHEN len([1 FOR r IN listed IF json_type(r) = 'OBJECT']) = len(listed)
            THEN listed END AS records
FROM (SELECT *, CASE WHEN json_type(document, '$.records') = 'ARRAY'
                     THEN json_extract(document, '$.records[*]') END AS listed
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages))
