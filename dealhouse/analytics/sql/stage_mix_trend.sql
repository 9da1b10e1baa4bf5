SELECT snapshot_date, stage_name, count(*) AS deal_count, coalesce(sum(amount), 0) AS total_amount,
       deal_count / sum(deal_count) OVER whole_day AS count_share,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER whole_day, 0) AS amount_share
FROM history_rows
GROUP BY snapshot_date, stage_name
WINDOW whole_day AS (PARTITION BY snapshot_date)
