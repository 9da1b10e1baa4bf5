-- The current row of each deal among the standing rows of the pulls before a run.
SELECT DISTINCT ON (run_day, opportunity_id)
       * EXCLUDE (is_deleted, created_at, last_modified_at, dag_run_id)
FROM (SELECT *
      FROM (SELECT *, unnest(['2024-01-16', '2024-01-25', '2024-01-30', '2024-01-31', '9999-01-01']
                             ::DATE[]) AS run_day
            FROM stage_opportunities)
      WHERE as_utc_day(extracted_at) < run_day AND opportunity_id IS NOT NULL
      QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_day, opportunity_id))
WHERE is_deleted IS NOT TRUE
ORDER BY systemmodstamp DESC NULLS LAST
