SELECT (row_number() OVER (ORDER BY sum(counted) DESC, account_id))::INTEGER AS account_rank,
       account_id, account_name,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount
FROM open_deals
WHERE found_account_id IS NOT NULL
GROUP BY account_id, account_name
QUALIFY account_rank <= 20
