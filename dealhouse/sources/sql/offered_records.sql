-- Each record's curated and listed fields as a map from raw column to text, and whether a load
-- from the stored watermark takes the record.
SELECT sf_object, fetched_at, fields, as_instant(fields['systemmodstamp']) AS changed_at,
       last_systemmodstamp IS NULL
       OR changed_at > date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS is_due
FROM sent_records
LEFT JOIN (SELECT page_id, record_no,
                  map_from_entries(list((lower(field_name), as_landed_text(value)))) AS fields
           FROM sent_members
           SEMI JOIN listed_fields USING (sf_object, field_name)
           SEMI JOIN curated_fields USING (sf_object, field_name)
           GROUP BY ALL) USING (page_id, record_no)
LEFT JOIN extract_watermarks USING (sf_object)
