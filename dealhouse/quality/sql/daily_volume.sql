SELECT coalesce(close_date, DATE '2024-01-31') AS business_day, count(*) AS opportunities
FROM current_opportunities
GROUP BY ALL
