SELECT date_trunc('month', close_date)::DATE AS close_month,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount
FROM open_deals
GROUP BY ALL
