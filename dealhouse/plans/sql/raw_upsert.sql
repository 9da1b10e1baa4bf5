SELECT * FROM landed_opportunities
QUALIFY id IS NULL OR extracted_at = max(extracted_at) OVER (PARTITION BY id)
