WITH batch AS (SELECT sf_object, fields['id'] AS id, changed_at FROM offered_records WHERE is_due),
skipped AS (SELECT * FROM curated_fields ANTI JOIN listed_fields USING (sf_object, field_name)),
replaced AS (SELECT * FROM standing_rows SEMI JOIN batch USING (sf_object, id)),
kept AS (SELECT * FROM standing_rows ANTI JOIN batch USING (sf_object, id))
SELECT o.sf_object,
       (SELECT count(*) FROM skipped WHERE sf_object = o.sf_object) AS skipped_fields,
       (SELECT count(*) FROM parsed_pages WHERE sf_object = o.sf_object AND records IS NULL)
           AS unreadable_pages,
       coalesce(size, 0) AS batch_rows,
       (SELECT count(*) FROM replaced WHERE sf_object = o.sf_object) AS replaced_rows,
       (SELECT count(*) FROM kept WHERE sf_object = o.sf_object) + batch_rows AS raw_rows,
       last_systemmodstamp AS old_watermark,
       coalesce(newest, last_systemmodstamp, TIMESTAMPTZ '2024-01-31 00:00:00Z') AS new_watermark
FROM source_objects AS o
LEFT JOIN extract_watermarks USING (sf_object)
LEFT JOIN (SELECT sf_object, count(*) AS size, max(changed_at) AS newest FROM batch GROUP BY ALL)
    USING (sf_object)
