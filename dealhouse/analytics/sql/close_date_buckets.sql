SELECT CASE WHEN close_date < '2024-01-31' THEN 'overdue'
            WHEN close_date <= DATE '2024-01-31' + 30 THEN '0-30'
            WHEN close_date <= DATE '2024-01-31' + 60 THEN '31-60'
            WHEN close_date <= DATE '2024-01-31' + 90 THEN '61-90'
            WHEN close_date IS NOT NULL THEN 'later'
            ELSE 'undated' END AS bucket,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount
FROM open_deals
GROUP BY ALL
