SELECT DISTINCT ON (opportunity_id) *
FROM stage_opportunities
ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC
