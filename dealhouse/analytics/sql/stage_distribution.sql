SELECT stage_name, count(*) AS deal_count, coalesce(sum(amount), 0) AS total_amount,
       deal_count / sum(deal_count) OVER () AS count_share,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER (), 0) AS amount_share
FROM current_opportunities
GROUP BY stage_name
