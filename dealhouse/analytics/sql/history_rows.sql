-- Each history row once, with the deal's preceding row.
SELECT *, coalesce(stage_name NOT IN ('Closed Won', 'Closed Lost'), true) AS is_open,
       lag(snapshot_date) OVER deal AS previous_date, lag(stage_name) OVER deal AS previous_stage,
       lag(amount) OVER deal AS previous_amount
FROM (SELECT DISTINCT * FROM opportunity_snapshots)
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY snapshot_date)
