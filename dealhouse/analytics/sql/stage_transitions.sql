SELECT previous_stage AS from_stage, stage_name AS to_stage, count(*) AS move_count,
       count(DISTINCT opportunity_id) AS deal_count,
       coalesce(sum(amount::DECIMAL(28, 2) - previous_amount), 0) AS amount_change
FROM history_rows
WHERE previous_date IS NOT NULL AND stage_name IS DISTINCT FROM previous_stage
GROUP BY ALL
