SELECT grouping(industry, account_type, is_active, stage_name)::INTEGER AS all_mask,
       industry, account_type, is_active, stage_name,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount,
       count(DISTINCT found_account_id) AS account_count
FROM open_deals
GROUP BY CUBE (industry, account_type, is_active, stage_name)
HAVING count(*) > 0
