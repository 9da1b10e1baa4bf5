SELECT opportunity_id, systemmodstamp AS changed_at,
       lag(stage_name) OVER deal AS old_stage, stage_name AS new_stage,
       lag(amount) OVER deal AS old_amount, amount AS new_amount,
       lag(close_date) OVER deal AS old_close_date, close_date AS new_close_date,
       is_closed IS NOT TRUE AS reopened
FROM deal_versions
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY systemmodstamp)
QUALIFY lag(is_closed) OVER deal
    AND (old_stage IS DISTINCT FROM new_stage OR old_amount IS DISTINCT FROM new_amount
         OR old_close_date IS DISTINCT FROM new_close_date)
