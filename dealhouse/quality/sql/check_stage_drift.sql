SELECT opportunity_id, stage_name
FROM current_opportunities
WHERE stage_name NOT IN (FROM known_stages)
