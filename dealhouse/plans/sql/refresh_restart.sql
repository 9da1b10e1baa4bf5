WITH first_run AS (SELECT * FROM deals_at_runs WHERE run_day = '2024-01-16'),
second_run AS (
    SELECT DISTINCT ON (opportunity_id) *
    FROM (SELECT * FROM first_run
          UNION ALL
          SELECT * FROM deals_at_runs
          WHERE run_day = '2024-01-31' AND systemmodstamp >= (
              SELECT coalesce(max(systemmodstamp), '1900-01-01 00:00:00Z') FROM first_run))
    ORDER BY run_day DESC
)
SELECT opportunity_id, snapshot_date, stage_name, amount, probability, close_date,
       systemmodstamp AS source_last_modified_at
FROM (SELECT *, DATE '2024-01-16' AS snapshot_date FROM first_run
      UNION ALL
      SELECT *, DATE '2024-01-31' FROM second_run)
