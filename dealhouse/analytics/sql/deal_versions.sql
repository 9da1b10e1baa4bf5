SELECT DISTINCT ON (opportunity_id, systemmodstamp) *
FROM stage_opportunities
WHERE opportunity_id IS NOT NULL AND systemmodstamp IS NOT NULL AND is_deleted IS NOT TRUE
ORDER BY extracted_at DESC
