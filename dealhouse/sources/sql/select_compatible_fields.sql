SELECT sf_object, field_name,
       CASE WHEN position IS NULL THEN 'extra' WHEN listed THEN 'selected' ELSE 'skipped' END
           AS status,
       position AS curated_position, field_name IN ('Id', 'SystemModstamp') AS is_required,
       coalesce(filled, 0) AS filled_records
FROM curated_fields
FULL JOIN (SELECT *, true AS listed FROM listed_fields) USING (sf_object, field_name)
FULL JOIN (SELECT sf_object, field_name, count(*) FILTER (json_type(value) <> 'NULL') AS filled
           FROM sent_members GROUP BY ALL) USING (sf_object, field_name)
WHERE sf_object IN (FROM source_objects)
