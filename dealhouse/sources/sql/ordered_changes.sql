SELECT row_number() OVER (ORDER BY systemmodstamp, opportunity_id NULLS FIRST) AS change_no,
       systemmodstamp, opportunity_id AS id
FROM stage_opportunities
WHERE systemmodstamp > TIMESTAMPTZ '2024-01-12 21:00:00Z'
