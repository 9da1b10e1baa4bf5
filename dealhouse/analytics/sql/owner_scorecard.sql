SELECT owner_id, count(*) FILTER (is_open) AS open_count,
       coalesce(sum(amount) FILTER (is_open), 0) AS open_amount,
       coalesce(sum(amount::DECIMAL(28, 2) * probability * 0.01) FILTER (is_open), 0)
           AS weighted_amount,
       count(*) FILTER (is_open AND close_date < '2024-01-31') AS overdue_count,
       count(*) FILTER (is_closed) AS closed_count,
       count(*) FILTER (is_closed AND is_won) AS won_count,
       coalesce(sum(amount) FILTER (is_closed AND is_won), 0) AS won_amount,
       won_count / nullif(closed_count, 0) AS win_rate,
       rank() OVER (ORDER BY won_amount DESC) AS owner_rank
FROM (SELECT *, is_closed IS NOT TRUE AS is_open FROM current_opportunities)
GROUP BY owner_id
