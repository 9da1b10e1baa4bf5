SELECT sf_object, id, source_text, changed_at,
       strftime(timezone('UTC', changed_at), '%Y-%m-%dT%H:%M:%SZ') AS utc_text
FROM delivered_rows
