SELECT * FROM extract_watermarks WHERE sf_object NOT IN ('Account', 'Contact')
UNION ALL
SELECT sf_object, new_watermark, TIMESTAMPTZ '2024-01-31 00:00:00Z'
FROM extract_all_objects
WHERE sf_object IN ('Account', 'Contact')
