SELECT CASE grouping(billing_country, billing_state, billing_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
       END AS geo_level,
       billing_country, billing_state, billing_city,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount
FROM open_deals
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
HAVING count(*) > 0
