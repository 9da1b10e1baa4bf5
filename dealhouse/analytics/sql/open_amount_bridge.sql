WITH dates AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM history_rows GROUP BY snapshot_date QUALIFY earlier IS NOT NULL
),
valued AS (SELECT * REPLACE (coalesce(amount, 0)::DECIMAL(28, 2) AS amount) FROM history_rows)
SELECT later AS snapshot_date, earlier AS previous_date,
       sum(if(was.is_open, was.amount, 0)) AS opening_amount,
       sum(if(now.is_open AND was.is_open IS NOT TRUE, now.amount, 0)) AS added_amount,
       sum(if(now.is_open AND was.is_open, now.amount - was.amount, 0)) AS repriced_amount,
       sum(if(was.is_open AND now.stage_name = 'Closed Won', was.amount, 0)) AS won_amount,
       sum(if(was.is_open AND now.stage_name = 'Closed Lost', was.amount, 0)) AS lost_amount,
       sum(if(was.is_open AND now.is_open IS NULL, was.amount, 0)) AS vanished_amount,
       sum(if(now.is_open, now.amount, 0)) AS closing_amount
FROM (SELECT * FROM valued JOIN dates ON snapshot_date = earlier) AS was
FULL JOIN (SELECT * FROM valued JOIN dates ON snapshot_date = later) AS now
    USING (opportunity_id, earlier, later)
GROUP BY later, earlier
