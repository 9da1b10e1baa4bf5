SELECT DISTINCT ON (opportunity_id, snapshot_date)
       opportunity_id, snapshot_date, stage_name, amount, probability, close_date,
       systemmodstamp AS source_last_modified_at
FROM stage_opportunities
JOIN (SELECT DISTINCT as_utc_day(extracted_at) AS snapshot_date FROM landed_opportunities)
    ON as_utc_day(extracted_at) <= snapshot_date
WHERE opportunity_id IS NOT NULL AND is_deleted IS NOT TRUE
ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC
