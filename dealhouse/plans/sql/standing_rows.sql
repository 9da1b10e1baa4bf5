SELECT * FROM delivered_rows
QUALIFY id IS NULL OR extracted_at = max(extracted_at) OVER (PARTITION BY sf_object, id)
