WITH first_run AS (SELECT * FROM deals_at_runs WHERE run_day = '2024-01-16'),
second_run AS (
    SELECT DISTINCT ON (opportunity_id) *
    FROM (SELECT * FROM first_run
          UNION ALL
          SELECT * FROM deals_at_runs
          WHERE run_day = '2024-01-25' AND systemmodstamp >= (
              SELECT coalesce(max(systemmodstamp), '1900-01-01 00:00:00Z') FROM first_run))
    ORDER BY run_day DESC
)
SELECT DISTINCT ON (opportunity_id) * EXCLUDE (run_day), 1::BIGINT AS row_priority
FROM (SELECT * FROM second_run
      UNION ALL
      SELECT * FROM deals_at_runs
      WHERE run_day = '2024-01-31' AND systemmodstamp >= (
          SELECT coalesce(max(systemmodstamp), '1900-01-01 00:00:00Z') FROM second_run))
ORDER BY run_day DESC
