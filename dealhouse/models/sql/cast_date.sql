SELECT id, extracted_at, as_date(closedate) AS closedate FROM landed_opportunities
