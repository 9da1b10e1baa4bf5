WITH first_estimates AS (
    SELECT DISTINCT ON (opportunity_id) opportunity_id, probability::DOUBLE AS entered
    FROM history_rows
    WHERE is_open AND probability BETWEEN 0 AND 100
    ORDER BY snapshot_date
)
SELECT least(floor(entered / 10) * 10, 90)::INTEGER AS band, count(*) AS deal_count,
       avg(entered / 100) AS mean_estimate, avg(if(is_won, 1, 0)) AS win_rate,
       avg((entered / 100 - if(is_won, 1, 0)) ** 2) AS brier_score
FROM first_estimates JOIN current_opportunities USING (opportunity_id)
WHERE is_closed
GROUP BY band
