SELECT count(*) AS opportunity_count,
       (SELECT count(*) FROM open_deals) AS open_count,
       (SELECT coalesce(sum(counted), 0) FROM open_deals) AS open_amount,
       (SELECT coalesce(sum(weighted), 0) FROM open_deals) AS weighted_amount,
       count(*) FILTER (is_closed) AS closed_count,
       count(*) FILTER (is_closed AND is_won) AS won_count,
       won_count / nullif(closed_count, 0) AS win_rate, avg(amount) AS average_deal_size
FROM current_opportunities
