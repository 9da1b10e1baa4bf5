SELECT date_trunc('month', close_date)::DATE AS close_month,
       count(*) AS open_count, sum(counted) AS open_amount, sum(weighted) AS weighted_amount,
       sum(coalesce(counted * win_rate, weighted::DOUBLE)) AS adjusted_amount,
       count(*) - count(win_rate) AS fallback_count
FROM open_deals LEFT JOIN win_rate_by_stage USING (stage_name)
GROUP BY close_month
