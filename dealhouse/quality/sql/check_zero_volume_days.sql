SELECT unnest(generate_series(min(business_day), max(business_day), INTERVAL 1 DAY))::DATE
           AS business_day,
       0::BIGINT AS opportunities
FROM daily_volume
EXCEPT
SELECT business_day, 0 FROM daily_volume
