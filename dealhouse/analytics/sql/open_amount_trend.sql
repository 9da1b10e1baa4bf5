SELECT *, lag(snapshot_date) OVER dates AS previous_date,
       open_amount - lag(open_amount) OVER dates AS open_change,
       weighted_amount - lag(weighted_amount) OVER dates AS weighted_change
FROM (SELECT snapshot_date, count(*) FILTER (is_open) AS open_count,
             coalesce(sum(amount) FILTER (is_open), 0) AS open_amount,
             coalesce(sum(amount::DECIMAL(28, 2) * probability * 0.01) FILTER (is_open), 0)
                 AS weighted_amount
      FROM history_rows GROUP BY ALL)
WINDOW dates AS (ORDER BY snapshot_date)
