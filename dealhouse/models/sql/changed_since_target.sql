SELECT *
FROM stage_opportunities
WHERE is_deleted IS NOT TRUE
QUALIFY systemmodstamp >= coalesce(
    max(systemmodstamp) FILTER (extracted_at < TIMESTAMPTZ '2024-01-16 00:00:00Z') OVER (),
    TIMESTAMPTZ '1900-01-01 00:00:00Z')
