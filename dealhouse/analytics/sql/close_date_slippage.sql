WITH moved AS (
    SELECT *, lag(close_date) OVER deal AS planned
    FROM history_rows
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY snapshot_date)
    QUALIFY is_open AND lag(is_open) OVER deal AND close_date <> planned
)
SELECT previous_stage AS stage_name, count(*) FILTER (close_date < planned) AS pulled_in_count,
       count(*) FILTER (close_date > planned) AS pushed_count,
       avg(close_date - planned) FILTER (close_date > planned) AS mean_days_pushed,
       coalesce(sum(previous_amount) FILTER (date_trunc('month', close_date) > planned), 0)
           AS slipped_amount
FROM moved
GROUP BY previous_stage
